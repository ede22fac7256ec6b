-- Reloads with the same date and label as the pair's previous load.
WITH loads AS (
  SELECT indicator_id, area_id, ingested_at, max(date_updated_local) AS d, max(area_type) AS label, count(*) AS n
  FROM indicator_data WHERE indicator_id IS NOT NULL AND area_id IS NOT NULL
  GROUP BY indicator_id, area_id, ingested_at
),
marked AS (
  SELECT *, lag(ingested_at) OVER w IS NOT NULL
            AND d IS NOT DISTINCT FROM lag(d) OVER w
            AND label IS NOT DISTINCT FROM lag(label) OVER w AS redundant
  FROM loads WINDOW w AS (PARTITION BY indicator_id, area_id ORDER BY ingested_at)
)
SELECT indicator_id, area_id, count(*) AS n_loads, count(*) FILTER (WHERE redundant) AS n_redundant,
       coalesce(sum(n) FILTER (WHERE redundant), 0) AS redundant_rows
FROM marked GROUP BY indicator_id, area_id
