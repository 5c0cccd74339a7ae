-- Per event day: rows, redelivered copies, arrivals over an hour late, worst lag in seconds.
SELECT CAST(event_time AS DATE) AS event_date,
       CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) - COUNT(DISTINCT event_id) AS BIGINT) AS copies,
       CAST(COUNT(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(event_time) > 3600000000) AS BIGINT) AS late_rows,
       max(epoch_us(ingested_at) - epoch_us(event_time)) / 1e6 AS max_lag_seconds
FROM shop_events
GROUP BY 1
