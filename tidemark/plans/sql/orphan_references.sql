-- Identifiers used by facts, errors or availability that the catalogues lack.
WITH listed AS (SELECT indicator_id, unnest(list_distinct(area_ids)) AS area_id FROM area_availability),
uses AS (
  SELECT 'facts' AS source, 'indicator' AS kind, indicator_id AS id FROM indicator_data
  UNION ALL SELECT 'facts', 'area_type', area_id FROM indicator_data
  UNION ALL SELECT 'errors', 'indicator', indicator_id FROM ingestion_errors
  UNION ALL SELECT 'errors', 'area_type', area_id FROM ingestion_errors
  UNION ALL SELECT 'availability', 'indicator', indicator_id FROM area_availability
  UNION ALL SELECT 'availability', 'area_type', area_id FROM listed
)
SELECT source, kind, id, count(*) AS n_rows FROM uses
WHERE id IS NOT NULL
  AND ((kind = 'indicator' AND id NOT IN (SELECT indicator_id FROM indicator_catalogue WHERE indicator_id IS NOT NULL))
    OR (kind = 'area_type' AND id NOT IN (SELECT area_id FROM area_types WHERE area_id IS NOT NULL)))
GROUP BY source, kind, id
