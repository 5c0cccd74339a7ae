-- Change in visit conversion split into traffic-mix and within-source rate effects per source.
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
p AS (
    SELECT traffic_source,
           count(CASE WHEN visit_date BETWEEN DATE '2025-02-10' AND DATE '2025-03-09' THEN 1 END) AS vb,
           count(CASE WHEN visit_date BETWEEN DATE '2025-02-10' AND DATE '2025-03-09' AND converted THEN 1 END) AS cb,
           count(CASE WHEN visit_date BETWEEN DATE '2025-03-10' AND DATE '2025-04-06' THEN 1 END) AS va,
           count(CASE WHEN visit_date BETWEEN DATE '2025-03-10' AND DATE '2025-04-06' AND converted THEN 1 END) AS ca
    FROM visits
    WHERE visit_date BETWEEN DATE '2025-02-10' AND DATE '2025-04-06'
    GROUP BY traffic_source
),
s AS (
    SELECT traffic_source,
           coalesce(CASE WHEN sum(vb) OVER () > 0 THEN vb / sum(vb) OVER () END, 0.0) AS share_before,
           coalesce(CASE WHEN sum(va) OVER () > 0 THEN va / sum(va) OVER () END, 0.0) AS share_after,
           coalesce(CASE WHEN vb > 0 THEN cb / vb END, CASE WHEN va > 0 THEN ca / va END) AS rate_before,
           coalesce(CASE WHEN va > 0 THEN ca / va END, CASE WHEN vb > 0 THEN cb / vb END) AS rate_after
    FROM p
)
SELECT traffic_source, share_before, share_after, rate_before, rate_after,
       (share_after - share_before) * (rate_before + rate_after) / 2 AS mix_effect,
       (rate_after - rate_before) * (share_before + share_after) / 2 AS rate_effect
FROM s
