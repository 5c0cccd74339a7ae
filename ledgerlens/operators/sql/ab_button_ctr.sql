-- Buy-button impressions, clicks and click-through rate after first exposure.
WITH x AS (
    SELECT DISTINCT a.*, e.started_at, e.ended_at, e.control_variant
    FROM ab_exposures a JOIN experiments e USING (experiment_id)
    WHERE a.exposed_at >= e.started_at AND (e.ended_at IS NULL OR a.exposed_at < e.ended_at)
),
f AS (
    SELECT *, row_number() OVER (PARTITION BY experiment_id, user_id ORDER BY exposed_at, exposure_id) AS rn,
           COUNT(*) OVER (PARTITION BY experiment_id, user_id) AS n_exposures,
           COUNT(DISTINCT variant) OVER (PARTITION BY experiment_id, user_id) AS n_variants
    FROM x
),
o AS (SELECT DISTINCT order_id, user_id, order_date, amount, status FROM shop_orders),
units0 AS (
    SELECT experiment_id, user_id, variant, exposed_at AS first_exposed_at, platform, user_type,
           n_exposures, n_variants > 1 AS conflicting, ended_at, control_variant
    FROM f WHERE rn = 1
),
units AS (
    SELECT u.*, min(o.order_date) AS first_order_at
    FROM units0 u LEFT JOIN o ON o.user_id = u.user_id AND o.order_date >= u.first_exposed_at
        AND (u.ended_at IS NULL OR o.order_date < u.ended_at) AND lower(trim(o.status)) = 'completed'
    GROUP BY ALL
)
, ev AS (
    SELECT DISTINCT event_id, user_id, event_time, event_type FROM shop_events
    WHERE element = 'buy_button' AND event_type IN ('impression', 'click')
),
j AS (
    SELECT u.experiment_id, u.variant, ev.event_type
    FROM units u JOIN ev ON ev.user_id = u.user_id AND ev.event_time >= u.first_exposed_at
        AND (u.ended_at IS NULL OR ev.event_time < u.ended_at)
),
s AS (SELECT experiment_id, variant, COUNT(*) AS users FROM units GROUP BY 1, 2),
c AS (
    SELECT experiment_id, variant, COUNT(*) FILTER (WHERE event_type = 'impression') AS imp,
           COUNT(*) FILTER (WHERE event_type = 'click') AS clk
    FROM j GROUP BY 1, 2
)
SELECT s.experiment_id, s.variant, CAST(s.users AS BIGINT) AS users,
       CAST(COALESCE(imp, 0) AS BIGINT) AS impressions, CAST(COALESCE(clk, 0) AS BIGINT) AS clicks,
       CAST(clk AS DOUBLE) / NULLIF(imp, 0) AS ctr
FROM s LEFT JOIN c USING (experiment_id, variant)
