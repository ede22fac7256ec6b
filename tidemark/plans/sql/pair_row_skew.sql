-- Rows, share, pairs, loads and rank per indicator.
WITH per AS (
  SELECT indicator_id, count(*) AS n_rows, count(DISTINCT area_id) AS n_pairs,
         count(DISTINCT (area_id, ingested_at)) AS n_loads
  FROM indicator_data GROUP BY indicator_id
)
SELECT indicator_id, n_rows, n_rows / (SELECT count(*) FROM indicator_data) AS share, n_pairs, n_loads,
       CAST(dense_rank() OVER (ORDER BY n_rows DESC) AS INTEGER) AS rank
FROM per
