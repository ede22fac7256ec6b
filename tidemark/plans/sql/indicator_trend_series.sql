-- Per-place series of current values with the change from the previous period.
WITH last AS (SELECT indicator_id, area_id, max(ingested_at) AS last_at FROM indicator_data WHERE indicator_id IS NOT NULL AND area_id IS NOT NULL GROUP BY indicator_id, area_id),
cur AS (SELECT f.* FROM indicator_data f JOIN last l ON f.indicator_id = l.indicator_id AND f.area_id = l.area_id AND f.ingested_at = l.last_at),
pts AS (
  SELECT indicator_id, area_id, area_code, sex, age, category_type, category, time_period_sortable,
         min(time_period) AS time_period, count(DISTINCT value) AS n_values,
         CASE WHEN count(DISTINCT value) = 1 THEN max(value) END AS value
  FROM cur WHERE area_code IS NOT NULL AND time_period_sortable IS NOT NULL
  GROUP BY indicator_id, area_id, area_code, sex, age, category_type, category, time_period_sortable
)
SELECT *, lag(time_period_sortable) OVER w AS previous_sortable, lag(value) OVER w AS previous_value,
       value - lag(value) OVER w AS change
FROM pts
WINDOW w AS (PARTITION BY indicator_id, area_id, area_code, sex, age, category_type, category ORDER BY time_period_sortable)
