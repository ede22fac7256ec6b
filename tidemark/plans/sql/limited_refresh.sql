-- The work list cut after about 10 pairs without splitting an indicator.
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
), avail AS (
  SELECT indicator_id, area_id, count(*) AS times_listed
  FROM (SELECT indicator_id, unnest(area_ids) AS area_id FROM area_availability)
  WHERE area_id IS NOT NULL
  GROUP BY indicator_id, area_id
), mismatch AS (
  SELECT DISTINCT f.indicator_id, f.area_id, f.area_type AS area_type_data, a.short AS area_type_meta
  FROM indicator_data f JOIN area_types a ON f.area_id = a.area_id
  WHERE f.area_type IS NOT NULL AND a.short IS NOT NULL AND f.area_type <> a.short
), unresolved AS (
  SELECT DISTINCT e.indicator_id, e.area_id
  FROM ingestion_errors e JOIN last l ON e.indicator_id = l.indicator_id AND e.area_id = l.area_id
  WHERE e.logged_at >= l.last_at
), work AS (
  SELECT DISTINCT * FROM (
    SELECT a.indicator_id, a.area_id FROM avail a JOIN stale s ON a.indicator_id = s.indicator_id
    UNION ALL SELECT indicator_id, area_id FROM mismatch
    UNION ALL SELECT indicator_id, area_id FROM unresolved)
),
numbered AS (SELECT *, row_number() OVER (ORDER BY indicator_id ASC NULLS LAST, area_id ASC NULLS LAST) AS pos FROM work),
cut AS (SELECT indicator_id FROM numbered WHERE pos = 11)
SELECT * FROM numbered
WHERE NOT EXISTS (SELECT 1 FROM cut) OR indicator_id <= (SELECT indicator_id FROM cut)
   OR ((SELECT indicator_id FROM cut) IS NULL AND indicator_id IS NOT NULL)
