-- Pairs whose first attempt failed, by response status, and how many the second attempt rescued.
WITH f AS (SELECT DISTINCT indicator_id, area_id, http_status FROM fetch_attempts WHERE attempt = 1 AND NOT succeeded),
s AS (SELECT indicator_id, area_id, bool_or(succeeded) AS ok FROM fetch_attempts WHERE attempt = 2 GROUP BY ALL)
SELECT f.http_status, count(*) AS n_failed, count(s.ok) AS n_retried, count(*) FILTER (WHERE s.ok) AS n_recovered,
       count(*) FILTER (WHERE s.ok) / count(*) AS recovery_rate
FROM f LEFT JOIN s ON s.indicator_id = f.indicator_id AND s.area_id = f.area_id
GROUP BY f.http_status
