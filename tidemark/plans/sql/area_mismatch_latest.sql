-- Pairs whose latest load carries a label other than the catalogue's.
WITH last AS (
  SELECT indicator_id, area_id, max(ingested_at) AS last_at
  FROM indicator_data
  WHERE indicator_id IS NOT NULL AND area_id IS NOT NULL
  GROUP BY indicator_id, area_id
)
SELECT DISTINCT f.indicator_id, f.area_id, f.area_type AS area_type_data, a.short AS area_type_meta
FROM indicator_data f
JOIN last l ON f.indicator_id = l.indicator_id AND f.area_id = l.area_id AND f.ingested_at = l.last_at
JOIN area_types a ON f.area_id = a.area_id
WHERE f.area_type IS NOT NULL AND a.short IS NOT NULL AND f.area_type <> a.short
