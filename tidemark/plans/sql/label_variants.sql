-- Stored labels equal to the catalogue's up to case and outer white space.
SELECT f.area_id, f.area_type, a.short, count(*) AS n_rows
FROM indicator_data f JOIN area_types a ON f.area_id = a.area_id
WHERE f.area_type IS NOT NULL AND a.short IS NOT NULL AND f.area_type <> a.short
  AND lower(regexp_replace(f.area_type, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(a.short, '^\s+|\s+$', '', 'g'))
GROUP BY f.area_id, f.area_type, a.short
