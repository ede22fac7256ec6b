-- Indicators listed more than once, with their distinct valid dates and the one chosen.
SELECT indicator_id, count(*) AS n_rows, count(DISTINCT CASE WHEN regexp_matches(date_updated, '^\s*\d{1,2}/\d{1,2}/\d{4}\s*$') THEN try_strptime(trim(date_updated), '%d/%m/%Y')::DATE END) AS n_dates, max(CASE WHEN regexp_matches(date_updated, '^\s*\d{1,2}/\d{1,2}/\d{4}\s*$') THEN try_strptime(trim(date_updated), '%d/%m/%Y')::DATE END) AS chosen_date
FROM indicator_catalogue GROUP BY indicator_id HAVING count(*) > 1
