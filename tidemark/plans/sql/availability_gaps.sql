-- Pairs only published, or only stored.
WITH avail AS (
  SELECT indicator_id, area_id, count(*) AS times_listed
  FROM (SELECT indicator_id, unnest(area_ids) AS area_id FROM area_availability)
  WHERE area_id IS NOT NULL
  GROUP BY indicator_id, area_id
),
stored AS (SELECT DISTINCT indicator_id, area_id FROM indicator_data WHERE indicator_id IS NOT NULL AND area_id IS NOT NULL)
SELECT indicator_id, area_id, 'never_loaded' AS gap FROM (SELECT indicator_id, area_id FROM avail EXCEPT SELECT * FROM stored)
UNION ALL
SELECT indicator_id, area_id, 'not_published' FROM (SELECT * FROM stored EXCEPT SELECT indicator_id, area_id FROM avail)
