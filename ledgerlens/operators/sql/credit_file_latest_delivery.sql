-- Current version of each delivered file name and its number of delivery times.
WITH d AS (SELECT DISTINCT file_name, received_at, content FROM credit_files),
r AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, content DESC) AS rn,
           COUNT(DISTINCT received_at) OVER (PARTITION BY file_name) AS deliveries
    FROM d
)
SELECT file_name, received_at, CAST(deliveries AS BIGINT) AS deliveries, content FROM r WHERE rn = 1
