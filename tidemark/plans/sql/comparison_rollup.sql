-- Current rows by comparison category per pair, per indicator and overall, with shares.
WITH last AS (SELECT indicator_id, area_id, max(ingested_at) AS last_at FROM indicator_data WHERE indicator_id IS NOT NULL AND area_id IS NOT NULL GROUP BY indicator_id, area_id),
cur AS (SELECT f.* FROM indicator_data f JOIN last l ON f.indicator_id = l.indicator_id AND f.area_id = l.area_id AND f.ingested_at = l.last_at),
r AS (SELECT indicator_id, area_id, compared_to_england_value_or_percentiles AS comparison FROM cur),
lv AS (
  SELECT 'pair' AS level, indicator_id, area_id, comparison, count(*) AS n_rows FROM r GROUP BY indicator_id, area_id, comparison
  UNION ALL SELECT 'indicator', indicator_id, NULL, comparison, count(*) FROM r GROUP BY indicator_id, comparison
  UNION ALL SELECT 'all', NULL, NULL, comparison, count(*) FROM r GROUP BY comparison
)
SELECT level, indicator_id, area_id, comparison, n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY level, indicator_id, area_id) AS share
FROM lv
