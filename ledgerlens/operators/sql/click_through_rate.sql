-- Daily impressions, clicks and clicks per impression of each interface element.
WITH e AS (SELECT DISTINCT event_id, event_time, element, event_type FROM shop_events WHERE element IS NOT NULL)
SELECT CAST(event_time AS DATE) AS event_date, element,
       CAST(COUNT(*) FILTER (WHERE event_type = 'impression') AS BIGINT) AS impressions,
       CAST(COUNT(*) FILTER (WHERE event_type = 'click') AS BIGINT) AS clicks,
       CAST(COUNT(*) FILTER (WHERE event_type = 'click') AS DOUBLE)
           / NULLIF(COUNT(*) FILTER (WHERE event_type = 'impression'), 0) AS ctr
FROM e
WHERE event_type IN ('impression', 'click')
GROUP BY 1, 2
