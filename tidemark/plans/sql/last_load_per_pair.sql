-- Each stored pair's newest load time, its publication date and number of loads.
WITH last AS (
  SELECT indicator_id, area_id, max(ingested_at) AS last_at
  FROM indicator_data
  WHERE indicator_id IS NOT NULL AND area_id IS NOT NULL
  GROUP BY indicator_id, area_id
)
SELECT l.indicator_id, l.area_id, l.last_at AS ingested_at,
       (SELECT max(f.date_updated_local) FROM indicator_data f
        WHERE f.indicator_id = l.indicator_id AND f.area_id = l.area_id AND f.ingested_at = l.last_at) AS date_updated_local,
       (SELECT count(DISTINCT f.ingested_at) FROM indicator_data f
        WHERE f.indicator_id = l.indicator_id AND f.area_id = l.area_id) AS n_loads
FROM last l
