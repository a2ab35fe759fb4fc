-- Deliveries by serving store and nearest active store, with the spherical law of haversines.
WITH a AS (SELECT * FROM delivery_addresses QUALIFY ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY id) = 1),
d AS (SELECT o.id, o.store_id, a.latitude AS lat, a.longitude AS lon, s.latitude::DOUBLE AS slat, s.longitude::DOUBLE AS slon
      FROM sale_orders o LEFT JOIN stores s ON s.id = o.store_id
      LEFT JOIN a ON a.sale_id = o.id AND a.latitude BETWEEN -33 AND -5 AND a.longitude BETWEEN -74 AND -34
      WHERE o.delivery_seconds IS NOT NULL),
n AS (SELECT d.id, s.id AS nearest_store_id,
             2 * 6371 * ASIN(SQRT(POW(SIN(RADIANS(d.lat - s.latitude::DOUBLE) / 2), 2)
               + COS(RADIANS(d.lat)) * COS(RADIANS(s.latitude::DOUBLE)) * POW(SIN(RADIANS(d.lon - s.longitude::DOUBLE) / 2), 2))) AS km
      FROM d JOIN stores s ON s.is_active AND s.latitude IS NOT NULL AND s.longitude IS NOT NULL
      WHERE d.lat IS NOT NULL AND d.slat IS NOT NULL AND d.slon IS NOT NULL
      QUALIFY ROW_NUMBER() OVER (PARTITION BY d.id ORDER BY km, s.id) = 1)
SELECT d.store_id, n.nearest_store_id, COUNT(*) AS deliveries,
       SUM(CASE WHEN n.id IS NOT NULL THEN 2 * 6371 * ASIN(SQRT(POW(SIN(RADIANS(lat - slat) / 2), 2)
         + COS(RADIANS(lat)) * COS(RADIANS(slat)) * POW(SIN(RADIANS(lon - slon) / 2), 2))) END) AS served_km,
       SUM(n.km) AS nearest_km
FROM d LEFT JOIN n ON n.id = d.id GROUP BY 1, 2
