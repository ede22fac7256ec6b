-- Indicators republished after their latest stored version, or never stored.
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
), local_dates AS (
  SELECT indicator_id, min(date_updated_local) AS oldest
  FROM flagged WHERE is_latest AND date_updated_local IS NOT NULL
  GROUP BY indicator_id
),
stale AS (
  SELECT DISTINCT c.indicator_id
  FROM (SELECT indicator_id, CASE WHEN regexp_matches(date_updated, '^\s*\d{1,2}/\d{1,2}/\d{4}\s*$') THEN try_strptime(trim(date_updated), '%d/%m/%Y')::DATE END AS live_date FROM indicator_catalogue) c
  LEFT JOIN local_dates l ON c.indicator_id = l.indicator_id
  WHERE l.oldest IS NULL OR c.live_date > l.oldest
)
SELECT * FROM stale
