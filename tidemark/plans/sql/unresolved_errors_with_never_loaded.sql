-- Unresolved error pairs plus failed pairs never loaded.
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
SELECT indicator_id, area_id, false AS never_loaded FROM unresolved
UNION
SELECT DISTINCT e.indicator_id, e.area_id, true
FROM ingestion_errors e
WHERE e.indicator_id IS NOT NULL AND e.area_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM indicator_data f WHERE f.indicator_id = e.indicator_id AND f.area_id = e.area_id)
