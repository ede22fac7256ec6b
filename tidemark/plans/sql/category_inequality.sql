-- The highest and lowest category of each place, indicator, breakdown and period in current data.
WITH last AS (SELECT indicator_id, area_id, max(ingested_at) AS last_at FROM indicator_data WHERE indicator_id IS NOT NULL AND area_id IS NOT NULL GROUP BY indicator_id, area_id),
cur AS (SELECT f.* FROM indicator_data f JOIN last l ON f.indicator_id = l.indicator_id AND f.area_id = l.area_id AND f.ingested_at = l.last_at),
cells AS (
  SELECT indicator_id, area_id, area_code, sex, age, category_type, time_period, category, any_value(value) AS value
  FROM cur WHERE category_type IS NOT NULL AND category IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
  GROUP BY indicator_id, area_id, area_code, sex, age, category_type, time_period, category
  HAVING count(DISTINCT value) = 1
)
SELECT indicator_id, area_id, area_code, sex, age, category_type, time_period, count(*) AS n_categories,
       first(category ORDER BY value DESC, category) AS highest_category, max(value) AS highest_value,
       first(category ORDER BY value, category) AS lowest_category, min(value) AS lowest_value,
       max(value) - min(value) AS difference,
       CASE WHEN min(value) <> 0 THEN max(value) / min(value) END AS ratio
FROM cells
GROUP BY indicator_id, area_id, area_code, sex, age, category_type, time_period
HAVING count(*) >= 2
