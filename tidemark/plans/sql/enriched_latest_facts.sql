-- Current rows with catalogue attributes from the latest-dated catalogue rows and the area-type name.
WITH last AS (
  SELECT indicator_id, area_id, max(ingested_at) AS last_at
  FROM indicator_data
  WHERE indicator_id IS NOT NULL AND area_id IS NOT NULL
  GROUP BY indicator_id, area_id
),
cur AS (SELECT f.* FROM indicator_data f JOIN last l ON f.indicator_id = l.indicator_id AND f.area_id = l.area_id AND f.ingested_at = l.last_at),
dated AS (SELECT *, CASE WHEN regexp_matches(date_updated, '^\s*\d{1,2}/\d{1,2}/\d{4}\s*$') THEN try_strptime(trim(date_updated), '%d/%m/%Y')::DATE END AS d FROM indicator_catalogue),
best AS (SELECT indicator_id, max(d) AS m FROM dated GROUP BY indicator_id),
top AS (SELECT dated.* FROM dated JOIN best ON best.indicator_id = dated.indicator_id WHERE dated.d IS NOT DISTINCT FROM best.m),
attrs AS (
  SELECT indicator_id,
         CASE WHEN count(DISTINCT unit) = 1 THEN max(unit) END AS unit,
         CASE WHEN count(DISTINCT value_type) = 1 THEN max(value_type) END AS value_type,
         CASE WHEN count(DISTINCT polarity) = 1 THEN max(polarity) END AS polarity,
         CASE WHEN count(DISTINCT simple_name) = 1 THEN max(simple_name) END AS simple_name
  FROM top GROUP BY indicator_id
),
names AS (SELECT area_id, max(name) AS area_type_name FROM area_types GROUP BY area_id)
SELECT c.indicator_id, c.area_id, c.area_code, c.time_period, c.value, a.unit, a.value_type, a.polarity, a.simple_name,
       n.area_type_name
FROM cur c LEFT JOIN attrs a ON a.indicator_id = c.indicator_id LEFT JOIN names n ON n.area_id = c.area_id
