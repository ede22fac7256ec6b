-- Days from publication to load, per load and version.
SELECT indicator_id, area_id, ingested_at, date_updated_local,
       CAST(CAST(ingested_at AS DATE) - date_updated_local AS INTEGER) AS lag_days,
       count(*) AS n_rows
FROM indicator_data
GROUP BY indicator_id, area_id, ingested_at, date_updated_local
