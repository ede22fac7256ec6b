-- One row per place in current rows: usual name, area types, parents and rows.
WITH last AS (
  SELECT indicator_id, area_id, max(ingested_at) AS last_at
  FROM indicator_data
  WHERE indicator_id IS NOT NULL AND area_id IS NOT NULL
  GROUP BY indicator_id, area_id
),
cur AS (SELECT f.* FROM indicator_data f JOIN last l ON f.indicator_id = l.indicator_id AND f.area_id = l.area_id AND f.ingested_at = l.last_at),
r AS (SELECT * FROM cur WHERE area_code IS NOT NULL),
names AS (SELECT area_code, area_name, count(*) AS n FROM r WHERE area_name IS NOT NULL GROUP BY ALL),
best AS (
  SELECT area_code, max(area_name) FILTER (WHERE rn = 1) AS area_name, count(*) AS n_names
  FROM (SELECT *, row_number() OVER (PARTITION BY area_code ORDER BY n DESC, area_name ASC) AS rn FROM names)
  GROUP BY area_code
)
SELECT r.area_code, b.area_name, coalesce(b.n_names, 0) AS n_names,
       list_sort(list_distinct(list(r.area_id))) AS area_ids,
       list_sort(list_distinct(list(r.parent_code))) AS parent_codes, count(*) AS n_rows
FROM r LEFT JOIN best b ON b.area_code = r.area_code
GROUP BY r.area_code, b.area_name, b.n_names
