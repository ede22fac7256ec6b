-- Each area type's labels: first and last load, pairs, and whether current.
SELECT f.area_id, f.area_type, min(f.ingested_at) AS first_loaded, max(f.ingested_at) AS last_loaded,
       count(DISTINCT f.indicator_id) AS n_pairs,
       coalesce(bool_or(a.short = f.area_type), false) AS is_current
FROM indicator_data f LEFT JOIN area_types a ON a.area_id = f.area_id
WHERE f.area_id IS NOT NULL AND f.area_type IS NOT NULL
GROUP BY f.area_id, f.area_type
