-- Cells of one load holding more than one distinct value (null and NaN count).
SELECT indicator_id, area_id, ingested_at, area_code, sex, age, category_type, category, time_period,
       count(*) AS n_rows,
       count(DISTINCT CASE WHEN value IS NULL THEN 'null' WHEN isnan(value) THEN 'nan' ELSE CAST(value AS VARCHAR) END) AS n_values,
       min(value) FILTER (WHERE NOT isnan(value)) AS min_value,
       max(value) FILTER (WHERE NOT isnan(value)) AS max_value
FROM indicator_data
GROUP BY indicator_id, area_id, ingested_at, area_code, sex, age, category_type, category, time_period
HAVING n_values > 1
