-- Indicator and date of every latest update-log row, repeats kept.
WITH last AS (
  SELECT indicator_id, area_id, max(ingested_at) AS last_at
  FROM indicator_data
  WHERE indicator_id IS NOT NULL AND area_id IS NOT NULL
  GROUP BY indicator_id, area_id
),
flagged AS (
  SELECT DISTINCT f.indicator_id, f.area_id, f.area_type, f.date_updated_local,
         (f.ingested_at = l.last_at) IS TRUE AS is_latest,
         CASE WHEN f.ingested_at = l.last_at THEN f.ingested_at END AS ingested_at
  FROM indicator_data f
  LEFT JOIN last l ON f.indicator_id = l.indicator_id AND f.area_id = l.area_id
)
SELECT indicator_id, date_updated_local FROM flagged WHERE is_latest
