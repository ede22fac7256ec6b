-- Per area type: indicators published and stored, rows and last load.
WITH avail AS (
  SELECT indicator_id, area_id, count(*) AS times_listed
  FROM (SELECT indicator_id, unnest(area_ids) AS area_id FROM area_availability)
  WHERE area_id IS NOT NULL
  GROUP BY indicator_id, area_id
)
SELECT a.area_id, a.short,
  (SELECT count(DISTINCT v.indicator_id) FROM avail v WHERE v.area_id = a.area_id) AS published,
  (SELECT count(DISTINCT f.indicator_id) FROM indicator_data f WHERE f.area_id = a.area_id) AS stored,
  (SELECT count(*) FROM indicator_data f WHERE f.area_id = a.area_id) AS stored_rows,
  (SELECT max(f.ingested_at) FROM indicator_data f WHERE f.area_id = a.area_id) AS last_load_at
FROM area_types a
