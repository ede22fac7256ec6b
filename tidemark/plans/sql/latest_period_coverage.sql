-- Periods covered by each pair's current rows and places reporting the newest.
WITH last AS (SELECT indicator_id, area_id, max(ingested_at) AS last_at FROM indicator_data WHERE indicator_id IS NOT NULL AND area_id IS NOT NULL GROUP BY indicator_id, area_id),
cur AS (SELECT f.* FROM indicator_data f JOIN last l ON f.indicator_id = l.indicator_id AND f.area_id = l.area_id AND f.ingested_at = l.last_at),
p AS (
  SELECT indicator_id, area_id, time_period_sortable AS s, min(time_period) AS label, count(DISTINCT area_code) AS places
  FROM cur WHERE time_period_sortable IS NOT NULL GROUP BY ALL
),
b AS (SELECT indicator_id, area_id, count(*) AS n_periods, min(s) AS lo, max(s) AS hi FROM p GROUP BY ALL)
SELECT b.indicator_id, b.area_id, b.n_periods, b.lo AS first_sortable, f.label AS first_period,
       b.hi AS last_sortable, l.label AS last_period, l.places AS places_last
FROM b
JOIN p f ON f.indicator_id = b.indicator_id AND f.area_id = b.area_id AND f.s = b.lo
JOIN p l ON l.indicator_id = b.indicator_id AND l.area_id = b.area_id AND l.s = b.hi
