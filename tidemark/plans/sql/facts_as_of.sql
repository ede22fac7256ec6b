-- Each pair's latest load at or before 2026-06-30.
WITH before AS (SELECT * FROM indicator_data WHERE ingested_at <= TIMESTAMP '2026-06-30 00:00:00'
                AND indicator_id IS NOT NULL AND area_id IS NOT NULL),
last AS (SELECT indicator_id, area_id, max(ingested_at) AS last_at FROM before GROUP BY ALL)
SELECT b.indicator_id, b.area_id, b.area_code, b.sex, b.age, b.category, b.time_period, b.value,
       b.date_updated_local, b.ingested_at
FROM before b JOIN last l ON b.indicator_id = l.indicator_id AND b.area_id = l.area_id AND b.ingested_at = l.last_at
