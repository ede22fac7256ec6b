-- Catalogue dates left-joined to latest stored versions.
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
),
lv AS (SELECT indicator_id, date_updated_local FROM flagged WHERE is_latest),
live AS (SELECT DISTINCT indicator_id, CASE WHEN regexp_matches(date_updated, '^\s*\d{1,2}/\d{1,2}/\d{4}\s*$') THEN try_strptime(trim(date_updated), '%d/%m/%Y')::DATE END AS live_date FROM indicator_catalogue)
SELECT live.indicator_id, live.live_date, lv.date_updated_local AS local_date,
       count(lv.indicator_id) AS n_pairs,
       coalesce(live.live_date > lv.date_updated_local, false) OR lv.date_updated_local IS NULL AS newer
FROM live LEFT JOIN lv ON live.indicator_id = lv.indicator_id
GROUP BY live.indicator_id, live.live_date, lv.date_updated_local
