-- Distinct listed pairs with repeat counts.
WITH avail AS (
  SELECT indicator_id, area_id, count(*) AS times_listed
  FROM (SELECT indicator_id, unnest(area_ids) AS area_id FROM area_availability)
  WHERE area_id IS NOT NULL
  GROUP BY indicator_id, area_id
)
SELECT indicator_id, area_id, CAST(times_listed AS INTEGER) AS times_listed FROM avail
