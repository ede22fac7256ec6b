-- Loads grouped into runs split by gaps of more than 6 hours.
WITH times AS (SELECT DISTINCT ingested_at FROM indicator_data),
starts AS (
  SELECT ingested_at,
         CASE WHEN lag(ingested_at) OVER (ORDER BY ingested_at) IS NULL
               OR ingested_at - lag(ingested_at) OVER (ORDER BY ingested_at) > INTERVAL 6 HOUR
              THEN 1 ELSE 0 END AS s
  FROM times
),
runs AS (SELECT ingested_at, sum(s) OVER (ORDER BY ingested_at) AS run FROM starts)
SELECT min(f.ingested_at) AS run_start, max(f.ingested_at) AS run_end,
       count(DISTINCT (f.indicator_id, f.area_id, f.ingested_at)) AS n_loads,
       count(DISTINCT f.indicator_id) AS n_indicators, count(*) AS n_rows
FROM indicator_data f JOIN runs r ON f.ingested_at = r.ingested_at
GROUP BY r.run
