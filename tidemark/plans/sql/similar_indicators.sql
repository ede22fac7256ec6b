-- Pairs of indicators whose definition word sets have Jaccard similarity of at least 0.8.
WITH w AS (
  SELECT DISTINCT indicator_id, unnest(regexp_extract_all(lower(definition), '[\p{L}\p{N}]+')) AS word
  FROM indicator_catalogue WHERE indicator_id IS NOT NULL
),
n AS (SELECT indicator_id, count(*) AS n FROM w GROUP BY indicator_id),
i AS (
  SELECT a.indicator_id AS id_a, b.indicator_id AS id_b, count(*) AS inter
  FROM w a JOIN w b ON a.word = b.word AND a.indicator_id < b.indicator_id GROUP BY ALL
)
SELECT id_a, id_b, inter / (na.n + nb.n - inter) AS similarity
FROM i JOIN n na ON na.indicator_id = i.id_a JOIN n nb ON nb.indicator_id = i.id_b
WHERE inter / (na.n + nb.n - inter) >= 0.8
