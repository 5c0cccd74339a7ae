-- Funnel reach per platform of each user-day's first home view.
WITH e AS (
    SELECT DISTINCT event_id, user_id, CAST(event_time AS DATE) AS day, event_time, event_type, platform
    FROM shop_events WHERE user_id IS NOT NULL
),
h AS (
    SELECT user_id, day, event_time AS t, platform,
           row_number() OVER (PARTITION BY user_id, day ORDER BY event_time, event_id) AS rn
    FROM e WHERE event_type = 'home_view'
),
s1 AS (SELECT user_id, day, t, platform FROM h WHERE rn = 1),
s2 AS (SELECT s.user_id, s.day, s.platform, min(e.event_time) AS t FROM s1 s JOIN e
       ON e.user_id = s.user_id AND e.day = s.day AND e.event_type = 'add_to_cart' AND e.event_time > s.t GROUP BY ALL),
s3 AS (SELECT s.user_id, s.day, s.platform, min(e.event_time) AS t FROM s2 s JOIN e
       ON e.user_id = s.user_id AND e.day = s.day AND e.event_type = 'payment_start' AND e.event_time > s.t GROUP BY ALL),
s4 AS (SELECT s.user_id, s.day, s.platform, min(e.event_time) AS t FROM s3 s JOIN e
       ON e.user_id = s.user_id AND e.day = s.day AND e.event_type = 'purchase' AND e.event_time > s.t GROUP BY ALL),
c AS (
    SELECT p.platform,
           (SELECT count(*) FROM s1 WHERE s1.platform IS NOT DISTINCT FROM p.platform) AS r1,
           (SELECT count(*) FROM s2 WHERE s2.platform IS NOT DISTINCT FROM p.platform) AS r2,
           (SELECT count(*) FROM s3 WHERE s3.platform IS NOT DISTINCT FROM p.platform) AS r3,
           (SELECT count(*) FROM s4 WHERE s4.platform IS NOT DISTINCT FROM p.platform) AS r4
    FROM (SELECT DISTINCT platform FROM s1) p
),
r AS (
    SELECT platform, 1 AS step_no, 'home_view' AS step, r1 AS reached, NULL AS prev FROM c
    UNION ALL SELECT platform, 2, 'add_to_cart', r2, r1 FROM c
    UNION ALL SELECT platform, 3, 'payment_start', r3, r2 FROM c
    UNION ALL SELECT platform, 4, 'purchase', r4, r3 FROM c
)
SELECT platform, CAST(step_no AS INTEGER) AS step_no, step, CAST(reached AS BIGINT) AS reached,
       CASE WHEN prev > 0 THEN reached / prev END AS rate_from_previous
FROM r
