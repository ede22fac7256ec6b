-- Pairs whose stored rows, in any load, carry a label other than the catalogue's.
WITH mismatch AS (
  SELECT DISTINCT f.indicator_id, f.area_id, f.area_type AS area_type_data, a.short AS area_type_meta
  FROM indicator_data f JOIN area_types a ON f.area_id = a.area_id
  WHERE f.area_type IS NOT NULL AND a.short IS NOT NULL AND f.area_type <> a.short
)
SELECT * FROM mismatch
