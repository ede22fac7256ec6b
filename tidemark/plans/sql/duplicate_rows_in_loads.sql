-- Fact rows stored more than once in the same load: groups equal in all 30 columns.
SELECT indicator_id, area_id, ingested_at, area_code, time_period, copies FROM (
  SELECT *, count(*) AS copies FROM indicator_data GROUP BY ALL
) WHERE copies > 1
