-- Median seconds between funnel steps per platform, four weeks before and after 10 March 2025.
WITH e AS (
    SELECT DISTINCT event_id, user_id, CAST(event_time AS DATE) AS day, event_time AS t, event_type, platform
    FROM shop_events WHERE user_id IS NOT NULL AND event_time >= '2025-02-10' AND event_time < '2025-04-07'
),
s1 AS (SELECT user_id, day, arg_min(platform, (t, event_id)) AS platform, min(t) AS t1 FROM e WHERE event_type = 'home_view' GROUP BY ALL),
s2 AS (SELECT s1.*, min(t) AS t2 FROM s1 JOIN e USING (user_id, day) WHERE event_type = 'add_to_cart' AND t > t1 GROUP BY ALL),
s3 AS (SELECT s2.*, min(t) AS t3 FROM s2 JOIN e USING (user_id, day) WHERE event_type = 'payment_start' AND t > t2 GROUP BY ALL),
s4 AS (SELECT s3.*, min(t) AS t4 FROM s3 JOIN e USING (user_id, day) WHERE event_type = 'purchase' AND t > t3 GROUP BY ALL),
d AS (
    SELECT platform, 2 AS step_no, 'add_to_cart' AS step, day, epoch_us(t2) - epoch_us(t1) AS us FROM s2
    UNION ALL SELECT platform, 3, 'payment_start', day, epoch_us(t3) - epoch_us(t2) FROM s3
    UNION ALL SELECT platform, 4, 'purchase', day, epoch_us(t4) - epoch_us(t3) FROM s4
)
SELECT platform, step_no, step,
       count(*) FILTER (WHERE day < '2025-03-10') AS n_before, median(us) FILTER (WHERE day < '2025-03-10') / 1e6 AS median_before,
       count(*) FILTER (WHERE day >= '2025-03-10') AS n_after, median(us) FILTER (WHERE day >= '2025-03-10') / 1e6 AS median_after
FROM d
GROUP BY ALL
