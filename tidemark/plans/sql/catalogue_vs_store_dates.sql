-- Per catalogued indicator: live date, newest stored version, days behind.
WITH last AS (
  SELECT indicator_id, area_id, max(ingested_at) AS last_at
  FROM indicator_data
  WHERE indicator_id IS NOT NULL AND area_id IS NOT NULL
  GROUP BY indicator_id, area_id
),
live AS (SELECT indicator_id, max(CASE WHEN regexp_matches(date_updated, '^\s*\d{1,2}/\d{1,2}/\d{4}\s*$') THEN try_strptime(trim(date_updated), '%d/%m/%Y')::DATE END) AS live_date FROM indicator_catalogue GROUP BY indicator_id),
stored AS (
  SELECT f.indicator_id, max(f.date_updated_local) AS stored_date
  FROM indicator_data f JOIN last l ON f.indicator_id = l.indicator_id AND f.area_id = l.area_id AND f.ingested_at = l.last_at
  GROUP BY f.indicator_id
)
SELECT live.indicator_id, live.live_date, stored.stored_date,
       CAST(live.live_date - stored.stored_date AS INTEGER) AS days_behind,
       NOT EXISTS (SELECT 1 FROM indicator_data f WHERE f.indicator_id = live.indicator_id) AS never_loaded
FROM live LEFT JOIN stored ON live.indicator_id = stored.indicator_id
WHERE live.indicator_id IS NOT NULL
