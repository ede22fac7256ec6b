-- Current rows with value and confidence limits out of order, one row per broken rule.
WITH last AS (SELECT indicator_id, area_id, max(ingested_at) AS last_at FROM indicator_data WHERE indicator_id IS NOT NULL AND area_id IS NOT NULL GROUP BY indicator_id, area_id),
cur AS (SELECT f.* FROM indicator_data f JOIN last l ON f.indicator_id = l.indicator_id AND f.area_id = l.area_id AND f.ingested_at = l.last_at)
SELECT indicator_id, area_id, area_code, sex, age, category, time_period, value, rule FROM (
  SELECT *, 'low95_above_value' AS rule FROM cur WHERE lower_ci_95_0_limit > value
  UNION ALL SELECT *, 'value_above_up95' FROM cur WHERE value > upper_ci_95_0_limit
  UNION ALL SELECT *, 'low998_above_low95' FROM cur WHERE lower_ci_99_8_limit > lower_ci_95_0_limit
  UNION ALL SELECT *, 'up95_above_up998' FROM cur WHERE upper_ci_95_0_limit > upper_ci_99_8_limit
  UNION ALL SELECT *, 'low95_above_up95' FROM cur WHERE lower_ci_95_0_limit > upper_ci_95_0_limit
)
