-- Daily payment attempts, errors and error rate per gateway.
WITH e AS (SELECT DISTINCT event_id, event_time, gateway, event_type FROM shop_events WHERE gateway IS NOT NULL)
SELECT CAST(event_time AS DATE) AS event_date, gateway,
       CAST(COUNT(*) FILTER (WHERE event_type = 'payment_start') AS BIGINT) AS attempts,
       CAST(COUNT(*) FILTER (WHERE event_type = 'error') AS BIGINT) AS errors,
       CAST(COUNT(*) FILTER (WHERE event_type = 'error') AS DOUBLE)
           / NULLIF(COUNT(*) FILTER (WHERE event_type = 'payment_start'), 0) AS error_rate
FROM e
WHERE event_type IN ('payment_start', 'error')
GROUP BY 1, 2
