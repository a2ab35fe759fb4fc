"""Deliveries by the store that served them and the one that was nearest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.plans.building import deliveries
from comanda.plans.scope import Scope, child_rows
from comanda.sources.tables import tables

EARTH_KM = 6371.0
#: Latitudes and longitudes at which the chain can deliver.
LATITUDES, LONGITUDES = (-33.0, -5.0), (-74.0, -34.0)


def _half_chord(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """The squared half chord between two places on a unit sphere; it grows with their distance."""
    north, east = F.sin(F.radians(other_lat - lat) / 2), F.sin(F.radians(other_lon - lon) / 2)
    return north * north + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * east * east


def _km(half_chord: Column) -> Column:
    return 2 * EARTH_KM * F.asin(F.sqrt(F.when(half_chord > 1, 1.0).otherwise(half_chord)))


def delivery_nearest_store(spark: SparkSession, source, scope: Scope | None = None) -> DataFrame:
    """Deliveries and their distances, by serving store and nearest active store.

    A delivery goes to its order's first address. The active stores travel as one short list, so
    the nearest is found row by row, without a join. Deliveries that can't be measured (no usable
    place, no coordinates of their own store, no active store) are counted with a null nearest store.
    """
    t = tables(spark, source)
    stores = t.stores.select("id", "is_active", F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"))
    active = stores.where("is_active and lat is not null and lon is not null").agg(
        F.collect_list(F.struct("id", "lat", "lon")).alias("active"))
    own = stores.select(F.col("id").alias("store_id"), F.col("lat").alias("own_lat"), F.col("lon").alias("own_lon"))
    usable = F.col("latitude").between(*LATITUDES) & F.col("longitude").between(*LONGITUDES)
    places = child_rows(t, "delivery_addresses", scope).groupBy(F.col("sale_id").alias("id")).agg(
        F.min(F.struct(F.col("id").alias("address_id"), "latitude", "longitude")).alias("place")).select("id", "place.*")
    places = places.where(usable).select("id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    served = deliveries(t, scope, cols=("store_id",)).join(places, "id", "left").join(own, "store_id", "left").crossJoin(active)
    here = F.col("lat"), F.col("lon")
    served = served.withColumn("own", _half_chord(*here, F.col("own_lat"), F.col("own_lon")))
    nearest = F.array_min(F.transform("active", lambda s: F.struct(
        _half_chord(*here, s["lat"], s["lon"]).alias("far"), s["id"].alias("id"))))
    found = served.withColumn("nearest", F.when(F.col("own").isNotNull(), nearest)).select(
        "store_id", F.col("nearest.id").alias("nearest_store_id"), F.when(F.col("nearest").isNotNull(), _km(F.col("own"))).alias("served"),
        _km(F.col("nearest.far")).alias("near"))
    return found.groupBy("store_id", "nearest_store_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("served").alias("served_km"), F.sum("near").alias("nearest_km"))
