-- Cells whose single value changed between each pair's two latest loads.
WITH loads AS (
  SELECT indicator_id, area_id, ingested_at, max(date_updated_local) AS d
  FROM indicator_data WHERE indicator_id IS NOT NULL AND area_id IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY indicator_id, area_id ORDER BY ingested_at DESC) AS rk,
         count(*) OVER (PARTITION BY indicator_id, area_id) AS nl
  FROM loads
),
lp AS (SELECT * FROM ranked WHERE rk <= 2 AND nl >= 2),
cells AS (
  SELECT f.indicator_id, f.area_id, area_code, sex, age, category_type, category, time_period, lp.rk, lp.ingested_at,
         count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS nd, max(value) AS v
  FROM indicator_data f JOIN lp ON f.indicator_id = lp.indicator_id AND f.area_id = lp.area_id AND f.ingested_at = lp.ingested_at
  GROUP BY ALL
),
single AS (SELECT * FROM cells WHERE nd = 1)
SELECT n.indicator_id, n.area_id, n.area_code, n.sex, n.age, n.category_type, n.category, n.time_period,
       o.v AS old_value, n.v AS new_value, o.ingested_at AS previous_at, n.ingested_at AS latest_at
FROM single n JOIN single o
  ON n.rk = 1 AND o.rk = 2 AND n.indicator_id = o.indicator_id AND n.area_id = o.area_id
 AND n.area_code IS NOT DISTINCT FROM o.area_code AND n.sex IS NOT DISTINCT FROM o.sex
 AND n.age IS NOT DISTINCT FROM o.age AND n.category_type IS NOT DISTINCT FROM o.category_type
 AND n.category IS NOT DISTINCT FROM o.category AND n.time_period IS NOT DISTINCT FROM o.time_period
WHERE o.v IS DISTINCT FROM n.v
