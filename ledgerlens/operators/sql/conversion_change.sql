-- Visit conversion per platform four weeks before and after 2025-03-10.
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
)
, p AS (
    SELECT platform,
           COUNT(*) FILTER (WHERE visit_date BETWEEN DATE '2025-02-10' AND DATE '2025-03-09') AS vb,
           COUNT(*) FILTER (WHERE visit_date BETWEEN DATE '2025-02-10' AND DATE '2025-03-09' AND converted) AS cb,
           COUNT(*) FILTER (WHERE visit_date BETWEEN DATE '2025-03-10' AND DATE '2025-04-06') AS va,
           COUNT(*) FILTER (WHERE visit_date BETWEEN DATE '2025-03-10' AND DATE '2025-04-06' AND converted) AS ca
    FROM visits WHERE visit_date BETWEEN DATE '2025-02-10' AND DATE '2025-04-06'
    GROUP BY platform
)
SELECT platform, CAST(vb AS BIGINT) AS visits_before, CAST(cb AS BIGINT) AS conversions_before,
       CAST(cb AS DOUBLE) / NULLIF(vb, 0) AS rate_before,
       CAST(va AS BIGINT) AS visits_after, CAST(ca AS BIGINT) AS conversions_after,
       CAST(ca AS DOUBLE) / NULLIF(va, 0) AS rate_after,
       CAST(ca AS DOUBLE) / NULLIF(va, 0) - CAST(cb AS DOUBLE) / NULLIF(vb, 0) AS abs_change,
       (CAST(ca AS DOUBLE) / NULLIF(va, 0) - CAST(cb AS DOUBLE) / NULLIF(vb, 0))
           / NULLIF(CAST(cb AS DOUBLE) / NULLIF(vb, 0), 0) AS rel_change
FROM p
