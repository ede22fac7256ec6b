-- Each catalogue row's date text and its parsed date.
SELECT indicator_id, date_updated AS raw_date, CASE WHEN regexp_matches(date_updated, '^\s*\d{1,2}/\d{1,2}/\d{4}\s*$') THEN try_strptime(trim(date_updated), '%d/%m/%Y')::DATE END AS live_date, (CASE WHEN regexp_matches(date_updated, '^\s*\d{1,2}/\d{1,2}/\d{4}\s*$') THEN try_strptime(trim(date_updated), '%d/%m/%Y')::DATE END) IS NOT NULL AS valid
FROM indicator_catalogue
