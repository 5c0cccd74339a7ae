-- Before/after visit conversion overall, per platform and per traffic source, flagging drops of 15% or more.
WITH e AS (
    SELECT DISTINCT event_id, user_id, event_time, event_type, platform, traffic_source
    FROM shop_events WHERE user_id IS NOT NULL
),
r AS (
    SELECT *, CAST(event_time AS DATE) AS visit_date,
           row_number() OVER (PARTITION BY user_id, CAST(event_time AS DATE)
                              ORDER BY event_time, event_id) AS rn
    FROM e
),
visits AS (
    SELECT user_id, visit_date,
           max(CASE WHEN rn = 1 THEN platform END) AS platform,
           max(CASE WHEN rn = 1 THEN traffic_source END) AS traffic_source,
           bool_or(event_type = 'purchase') AS converted
    FROM r GROUP BY user_id, visit_date
),
k AS (
    SELECT 'all' AS dimension, 'all' AS segment, visit_date, converted FROM visits
    UNION ALL SELECT 'platform', platform, visit_date, converted FROM visits
    UNION ALL SELECT 'traffic_source', traffic_source, visit_date, converted FROM visits
),
p AS (
    SELECT dimension, segment,
           count(CASE WHEN visit_date BETWEEN DATE '2025-02-10' AND DATE '2025-03-09' THEN 1 END) AS vb,
           count(CASE WHEN visit_date BETWEEN DATE '2025-02-10' AND DATE '2025-03-09' AND converted THEN 1 END) AS cb,
           count(CASE WHEN visit_date BETWEEN DATE '2025-03-10' AND DATE '2025-04-06' THEN 1 END) AS va,
           count(CASE WHEN visit_date BETWEEN DATE '2025-03-10' AND DATE '2025-04-06' AND converted THEN 1 END) AS ca
    FROM k
    WHERE visit_date BETWEEN DATE '2025-02-10' AND DATE '2025-04-06'
    GROUP BY dimension, segment
),
x AS (
    SELECT dimension, segment, vb, va,
           CASE WHEN vb > 0 THEN cb / vb END AS rate_before,
           CASE WHEN va > 0 THEN ca / va END AS rate_after
    FROM p
),
y AS (SELECT *, CASE WHEN rate_before <> 0 THEN rate_after / rate_before - 1 END AS rel_change FROM x)
SELECT dimension, segment, CAST(vb AS BIGINT) AS visits_before, CAST(va AS BIGINT) AS visits_after,
       rate_before, rate_after, rel_change, coalesce(rel_change <= -0.15, false) AS flagged
FROM y
