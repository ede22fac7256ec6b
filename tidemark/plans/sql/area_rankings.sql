-- Places ranked by current value (highest first) within each breakdown and period.
WITH last AS (SELECT indicator_id, area_id, max(ingested_at) AS last_at FROM indicator_data WHERE indicator_id IS NOT NULL AND area_id IS NOT NULL GROUP BY indicator_id, area_id),
cur AS (SELECT f.* FROM indicator_data f JOIN last l ON f.indicator_id = l.indicator_id AND f.area_id = l.area_id AND f.ingested_at = l.last_at),
places AS (
  SELECT indicator_id, area_id, sex, age, category_type, category, time_period, area_code, max(value) AS value
  FROM cur WHERE value IS NOT NULL AND area_code IS NOT NULL AND area_code <> 'E92000001'
  GROUP BY ALL
)
SELECT *, rank() OVER g AS rank, count(*) OVER (PARTITION BY indicator_id, area_id, sex, age, category_type, category, time_period) AS n_places
FROM places
WINDOW g AS (PARTITION BY indicator_id, area_id, sex, age, category_type, category, time_period ORDER BY value DESC)
