-- One row per distinct load and label of the fact history.
SELECT indicator_id, area_id, area_type, date_updated_local, ingested_at, count(*) AS n_rows
FROM indicator_data
GROUP BY ALL
