-- Rows added, removed and unchanged between each pair's two latest loads.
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
rows AS (
  SELECT f.* EXCLUDE (ingested_at, date_updated_local), lp.rk
  FROM indicator_data f JOIN lp ON f.indicator_id = lp.indicator_id AND f.area_id = lp.area_id AND f.ingested_at = lp.ingested_at
),
c AS (SELECT * EXCLUDE (rk), count(*) FILTER (WHERE rk = 1) AS l, count(*) FILTER (WHERE rk = 2) AS p FROM rows GROUP BY ALL),
per AS (
  SELECT indicator_id, area_id, sum(l - least(l, p)) AS rows_added, sum(p - least(l, p)) AS rows_removed,
         sum(least(l, p)) AS rows_same
  FROM c GROUP BY indicator_id, area_id
),
s AS (
  SELECT indicator_id, area_id, max(ingested_at) FILTER (WHERE rk = 2) AS previous_at,
         max(ingested_at) FILTER (WHERE rk = 1) AS latest_at,
         max(d) FILTER (WHERE rk = 1) AS dl, max(d) FILTER (WHERE rk = 2) AS dp
  FROM lp GROUP BY indicator_id, area_id
)
SELECT s.indicator_id, s.area_id, s.previous_at, s.latest_at,
       coalesce(per.rows_added, 0) AS rows_added, coalesce(per.rows_removed, 0) AS rows_removed,
       coalesce(per.rows_same, 0) AS rows_same, s.dl IS DISTINCT FROM s.dp AS date_changed
FROM s LEFT JOIN per ON per.indicator_id = s.indicator_id AND per.area_id = s.area_id
