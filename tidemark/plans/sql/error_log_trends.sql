-- Failures per day and area type, with unresolved pairs.
WITH last AS (
  SELECT indicator_id, area_id, max(ingested_at) AS last_at
  FROM indicator_data
  WHERE indicator_id IS NOT NULL AND area_id IS NOT NULL
  GROUP BY indicator_id, area_id
), unresolved AS (
  SELECT DISTINCT e.indicator_id, e.area_id
  FROM ingestion_errors e JOIN last l ON e.indicator_id = l.indicator_id AND e.area_id = l.area_id
  WHERE e.logged_at >= l.last_at
)
SELECT CAST(e.logged_at AS DATE) AS day, e.area_id, count(*) AS n_errors,
       count(DISTINCT e.indicator_id) AS n_pairs,
       count(DISTINCT CASE WHEN r.indicator_id IS NOT NULL THEN e.indicator_id END) AS n_unresolved
FROM ingestion_errors e
LEFT JOIN unresolved r ON r.indicator_id = e.indicator_id AND r.area_id = e.area_id
GROUP BY CAST(e.logged_at AS DATE), e.area_id
