-- Every staged row with missing-value tokens made null and feed text cast to the stored types.
WITH n AS (
  SELECT req_indicator_id, req_area_id, attempt, fetched_at,
         CASE WHEN indicator_id IN ('', 'NaN', 'NA') THEN NULL ELSE indicator_id END AS indicator_id,
         CASE WHEN indicator_name IN ('', 'NaN', 'NA') THEN NULL ELSE indicator_name END AS indicator_name,
         CASE WHEN parent_code IN ('', 'NaN', 'NA') THEN NULL ELSE parent_code END AS parent_code,
         CASE WHEN parent_name IN ('', 'NaN', 'NA') THEN NULL ELSE parent_name END AS parent_name,
         CASE WHEN area_code IN ('', 'NaN', 'NA') THEN NULL ELSE area_code END AS area_code,
         CASE WHEN area_name IN ('', 'NaN', 'NA') THEN NULL ELSE area_name END AS area_name,
         CASE WHEN area_type IN ('', 'NaN', 'NA') THEN NULL ELSE area_type END AS area_type,
         CASE WHEN sex IN ('', 'NaN', 'NA') THEN NULL ELSE sex END AS sex,
         CASE WHEN age IN ('', 'NaN', 'NA') THEN NULL ELSE age END AS age,
         CASE WHEN category_type IN ('', 'NaN', 'NA') THEN NULL ELSE category_type END AS category_type,
         CASE WHEN category IN ('', 'NaN', 'NA') THEN NULL ELSE category END AS category,
         CASE WHEN time_period IN ('', 'NaN', 'NA') THEN NULL ELSE time_period END AS time_period,
         CASE WHEN value IN ('', 'NaN', 'NA') THEN NULL ELSE value END AS value,
         CASE WHEN lower_ci_95_0_limit IN ('', 'NaN', 'NA') THEN NULL ELSE lower_ci_95_0_limit END AS lower_ci_95_0_limit,
         CASE WHEN upper_ci_95_0_limit IN ('', 'NaN', 'NA') THEN NULL ELSE upper_ci_95_0_limit END AS upper_ci_95_0_limit,
         CASE WHEN lower_ci_99_8_limit IN ('', 'NaN', 'NA') THEN NULL ELSE lower_ci_99_8_limit END AS lower_ci_99_8_limit,
         CASE WHEN upper_ci_99_8_limit IN ('', 'NaN', 'NA') THEN NULL ELSE upper_ci_99_8_limit END AS upper_ci_99_8_limit,
         CASE WHEN count IN ('', 'NaN', 'NA') THEN NULL ELSE count END AS count,
         CASE WHEN denominator IN ('', 'NaN', 'NA') THEN NULL ELSE denominator END AS denominator,
         CASE WHEN value_note IN ('', 'NaN', 'NA') THEN NULL ELSE value_note END AS value_note,
         CASE WHEN recent_trend IN ('', 'NaN', 'NA') THEN NULL ELSE recent_trend END AS recent_trend,
         CASE WHEN compared_to_england_value_or_percentiles IN ('', 'NaN', 'NA') THEN NULL ELSE compared_to_england_value_or_percentiles END AS compared_to_england_value_or_percentiles,
         CASE WHEN compared_to_percentiles IN ('', 'NaN', 'NA') THEN NULL ELSE compared_to_percentiles END AS compared_to_percentiles,
         CASE WHEN time_period_sortable IN ('', 'NaN', 'NA') THEN NULL ELSE time_period_sortable END AS time_period_sortable,
         CASE WHEN new_data IN ('', 'NaN', 'NA') THEN NULL ELSE new_data END AS new_data,
         CASE WHEN compared_to_goal IN ('', 'NaN', 'NA') THEN NULL ELSE compared_to_goal END AS compared_to_goal,
         CASE WHEN time_period_range IN ('', 'NaN', 'NA') THEN NULL ELSE time_period_range END AS time_period_range
  FROM fetched_rows
)
SELECT req_indicator_id, req_area_id, attempt, fetched_at, CAST(indicator_id AS BIGINT) AS indicator_id, indicator_name, parent_code, parent_name, area_code, area_name, area_type, sex, age, category_type, category, time_period, CAST(value AS DOUBLE) AS value, CAST(lower_ci_95_0_limit AS DOUBLE) AS lower_ci_95_0_limit, CAST(upper_ci_95_0_limit AS DOUBLE) AS upper_ci_95_0_limit, CAST(lower_ci_99_8_limit AS DOUBLE) AS lower_ci_99_8_limit, CAST(upper_ci_99_8_limit AS DOUBLE) AS upper_ci_99_8_limit, CAST(count AS DECIMAL(38,0)) AS count, CAST(denominator AS DECIMAL(38,0)) AS denominator, value_note, recent_trend, compared_to_england_value_or_percentiles, compared_to_percentiles, CAST(time_period_sortable AS BIGINT) AS time_period_sortable, new_data, compared_to_goal, time_period_range FROM n
