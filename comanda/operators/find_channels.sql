-- Delivery channels (no in-person markers in the lower-cased name).
SELECT id, name, type FROM channels
WHERE NOT (lower(name) LIKE '%balcão%' OR lower(name) LIKE '%presencial%'
           OR lower(name) LIKE '%loja física%' OR lower(name) LIKE '%salão%')
