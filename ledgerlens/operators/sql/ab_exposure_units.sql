-- One row per experiment and exposed user with assignment and conversion.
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
SELECT experiment_id, user_id, variant, first_exposed_at, platform, user_type,
       CAST(n_exposures AS BIGINT) AS n_exposures, conflicting,
       first_order_at IS NOT NULL AS converted, first_order_at
FROM units
