-- Missing-value shares per indicator in its latest loads.
WITH last AS (
  SELECT indicator_id, area_id, max(ingested_at) AS last_at
  FROM indicator_data
  WHERE indicator_id IS NOT NULL AND area_id IS NOT NULL
  GROUP BY indicator_id, area_id
),
cur AS (SELECT f.* FROM indicator_data f JOIN last l ON f.indicator_id = l.indicator_id AND f.area_id = l.area_id AND f.ingested_at = l.last_at)
SELECT indicator_id, count(*) AS n_rows,
  avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) AS null_value,
  avg(CASE WHEN lower_ci_95_0_limit IS NULL OR upper_ci_95_0_limit IS NULL THEN 1.0 ELSE 0.0 END) AS null_ci95,
  avg(CASE WHEN count IS NULL THEN 1.0 ELSE 0.0 END) AS null_count,
  avg(CASE WHEN area_code IS NULL THEN 1.0 ELSE 0.0 END) AS null_area_code
FROM cur GROUP BY indicator_id
