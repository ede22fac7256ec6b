-- Sub-national current values beside the single national value of the same breakdown and period.
WITH last AS (SELECT indicator_id, area_id, max(ingested_at) AS last_at FROM indicator_data WHERE indicator_id IS NOT NULL AND area_id IS NOT NULL GROUP BY indicator_id, area_id),
cur AS (SELECT f.* FROM indicator_data f JOIN last l ON f.indicator_id = l.indicator_id AND f.area_id = l.area_id AND f.ingested_at = l.last_at),
nat AS (
  SELECT indicator_id, sex, age, category_type, category, time_period,
         CASE WHEN count(DISTINCT value) = 1 THEN max(value) END AS england_value
  FROM cur WHERE area_id = 15 AND area_code = 'E92000001'
  GROUP BY indicator_id, sex, age, category_type, category, time_period
)
SELECT c.indicator_id, c.area_id, c.area_code, c.sex, c.age, c.category_type, c.category, c.time_period,
       c.value, n.england_value, c.value - n.england_value AS difference,
       CASE WHEN n.england_value <> 0 THEN c.value / n.england_value END AS ratio
FROM cur c LEFT JOIN nat n
  ON c.indicator_id = n.indicator_id AND c.sex IS NOT DISTINCT FROM n.sex AND c.age IS NOT DISTINCT FROM n.age
 AND c.category_type IS NOT DISTINCT FROM n.category_type AND c.category IS NOT DISTINCT FROM n.category
 AND c.time_period IS NOT DISTINCT FROM n.time_period
WHERE c.area_id <> 15
