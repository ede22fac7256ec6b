-- Median gap between each indicator's versions and the next expected date.
WITH v AS (SELECT DISTINCT indicator_id, date_updated_local AS d FROM indicator_data WHERE date_updated_local IS NOT NULL),
g AS (SELECT *, d - lag(d) OVER (PARTITION BY indicator_id ORDER BY d) AS gap FROM v)
SELECT indicator_id, count(*) AS n_versions, max(d) AS last_date, CAST(median(gap) AS DOUBLE) AS median_gap_days,
       CASE WHEN median(gap) IS NOT NULL THEN max(d) + CAST(floor(median(gap)) AS INTEGER) END AS next_expected
FROM g GROUP BY indicator_id
