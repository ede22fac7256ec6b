-- Each load of a pair with the previous load's row count; shrank when below half of it.
WITH loads AS (
  SELECT indicator_id, area_id, ingested_at, count(*) AS n_rows
  FROM indicator_data WHERE indicator_id IS NOT NULL AND area_id IS NOT NULL
  GROUP BY indicator_id, area_id, ingested_at
),
paired AS (
  SELECT *, lag(ingested_at) OVER w AS prev_ingested_at, lag(n_rows) OVER w AS prev_rows
  FROM loads WINDOW w AS (PARTITION BY indicator_id, area_id ORDER BY ingested_at)
)
SELECT indicator_id, area_id, ingested_at, n_rows, prev_ingested_at, prev_rows,
       n_rows - prev_rows AS row_change, n_rows / prev_rows AS row_ratio,
       coalesce(n_rows < prev_rows * 0.5, false) AS shrank
FROM paired
