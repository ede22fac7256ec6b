-- One line per run: pairs loaded, pairs loaded for the first time, and rows; a gap of over 6 hours starts a run.
WITH times AS (SELECT DISTINCT ingested_at FROM indicator_data WHERE ingested_at IS NOT NULL),
starts AS (
  SELECT ingested_at,
         coalesce(ingested_at - lag(ingested_at) OVER (ORDER BY ingested_at) > INTERVAL 6 HOUR, true) AS is_start
  FROM times
),
runs AS (SELECT ingested_at, count(*) FILTER (WHERE is_start) OVER (ORDER BY ingested_at) AS run FROM starts),
loaded AS (
  SELECT r.run, f.indicator_id, f.area_id, f.ingested_at,
         min(r.run) OVER (PARTITION BY f.indicator_id, f.area_id) AS first_run
  FROM indicator_data f JOIN runs r ON f.ingested_at = r.ingested_at
)
SELECT min(ingested_at) AS run_start, max(ingested_at) AS run_end,
       count(DISTINCT (indicator_id, area_id)) AS pairs_loaded,
       count(DISTINCT (indicator_id, area_id)) FILTER (WHERE run = first_run) AS pairs_first_loaded,
       count(*) AS rows_appended
FROM loaded
GROUP BY run
