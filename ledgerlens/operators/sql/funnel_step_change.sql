-- Funnel reach and step rates in the four weeks before and after 2025-03-10, by user-day date.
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
steps AS (
    SELECT 1 AS step_no, 'home_view' AS step, day FROM s1
    UNION ALL SELECT 2, 'add_to_cart', day FROM s2
    UNION ALL SELECT 3, 'payment_start', day FROM s3
    UNION ALL SELECT 4, 'purchase', day FROM s4
),
c AS (
    SELECT n.step_no, n.step,
           count(CASE WHEN s.day BETWEEN DATE '2025-02-10' AND DATE '2025-03-09' THEN 1 END) AS b,
           count(CASE WHEN s.day BETWEEN DATE '2025-03-10' AND DATE '2025-04-06' THEN 1 END) AS a
    FROM (VALUES (1, 'home_view'), (2, 'add_to_cart'), (3, 'payment_start'), (4, 'purchase')) n(step_no, step)
    LEFT JOIN steps s ON s.step_no = n.step_no
    GROUP BY n.step_no, n.step
),
r AS (
    SELECT c.*, p.b AS pb, p.a AS pa FROM c LEFT JOIN c p ON p.step_no = c.step_no - 1
),
x AS (
    SELECT step_no, step, b, a,
           CASE WHEN pb > 0 THEN b / pb END AS rate_before,
           CASE WHEN pa > 0 THEN a / pa END AS rate_after
    FROM r
)
SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(b AS BIGINT) AS reached_before,
       CAST(a AS BIGINT) AS reached_after, rate_before, rate_after, rate_after - rate_before AS rate_change
FROM x
