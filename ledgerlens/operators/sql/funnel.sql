-- Reach per funnel step within each user-day: step k is the earliest event of its type after step k-1.
WITH e AS (
    SELECT DISTINCT event_id, user_id, CAST(event_time AS DATE) AS day, event_time, event_type
    FROM shop_events WHERE user_id IS NOT NULL
),
s1 AS (SELECT user_id, day, min(event_time) AS t FROM e WHERE event_type = 'home_view' GROUP BY ALL),
s2 AS (SELECT s.user_id, s.day, min(e.event_time) AS t FROM s1 s JOIN e
       ON e.user_id = s.user_id AND e.day = s.day AND e.event_type = 'add_to_cart' AND e.event_time > s.t GROUP BY ALL),
s3 AS (SELECT s.user_id, s.day, min(e.event_time) AS t FROM s2 s JOIN e
       ON e.user_id = s.user_id AND e.day = s.day AND e.event_type = 'payment_start' AND e.event_time > s.t GROUP BY ALL),
s4 AS (SELECT s.user_id, s.day, min(e.event_time) AS t FROM s3 s JOIN e
       ON e.user_id = s.user_id AND e.day = s.day AND e.event_type = 'purchase' AND e.event_time > s.t GROUP BY ALL),
r AS (
    SELECT 1 AS step_no, 'home_view' AS step, (SELECT count(*) FROM s1) AS reached, NULL AS prev
    UNION ALL SELECT 2, 'add_to_cart', (SELECT count(*) FROM s2), (SELECT count(*) FROM s1)
    UNION ALL SELECT 3, 'payment_start', (SELECT count(*) FROM s3), (SELECT count(*) FROM s2)
    UNION ALL SELECT 4, 'purchase', (SELECT count(*) FROM s4), (SELECT count(*) FROM s3)
)
SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(reached AS BIGINT) AS reached,
       CASE WHEN prev > 0 THEN reached / prev END AS rate_from_previous
FROM r
