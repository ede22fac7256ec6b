-- Sub-national loads holding national comparator rows.
SELECT indicator_id, area_id, ingested_at, count(*) AS n_rows
FROM indicator_data
WHERE area_code = 'E92000001' AND area_id IS NOT NULL AND area_id <> 15
GROUP BY indicator_id, area_id, ingested_at
