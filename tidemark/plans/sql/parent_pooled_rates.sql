-- Counts and denominators of distinct current rows pooled up to parent areas.
WITH last AS (SELECT indicator_id, area_id, max(ingested_at) AS last_at FROM indicator_data WHERE indicator_id IS NOT NULL AND area_id IS NOT NULL GROUP BY indicator_id, area_id),
cur AS (SELECT f.* FROM indicator_data f JOIN last l ON f.indicator_id = l.indicator_id AND f.area_id = l.area_id AND f.ingested_at = l.last_at),
rows AS (SELECT DISTINCT * FROM cur WHERE parent_code IS NOT NULL AND area_code IS NOT NULL)
SELECT indicator_id, area_id, parent_code, sex, age, category_type, category, time_period,
       count(DISTINCT area_code) AS n_places,
       count(*) FILTER (WHERE count IS NOT NULL AND denominator > 0) AS n_pooled,
       CAST(sum(count) FILTER (WHERE count IS NOT NULL AND denominator > 0) AS DECIMAL(38,0)) AS sum_count,
       CAST(sum(denominator) FILTER (WHERE count IS NOT NULL AND denominator > 0) AS DECIMAL(38,0)) AS sum_denominator,
       CAST(sum(count) FILTER (WHERE count IS NOT NULL AND denominator > 0) AS DOUBLE)
         / CAST(sum(denominator) FILTER (WHERE count IS NOT NULL AND denominator > 0) AS DOUBLE) AS pooled_rate
FROM rows
GROUP BY indicator_id, area_id, parent_code, sex, age, category_type, category, time_period
