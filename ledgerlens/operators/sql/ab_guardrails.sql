-- Guardrails per experiment and variant: window orders, completed orders, AOV, revenue per user and its
-- sample variance (units without revenue count 0) and refund rate. Money is summed in integer cents.
WITH x AS (
    SELECT DISTINCT a.*, e.started_at, e.ended_at
    FROM ab_exposures a JOIN experiments e USING (experiment_id)
    WHERE a.exposed_at >= e.started_at AND (e.ended_at IS NULL OR a.exposed_at < e.ended_at)
),
f AS (
    SELECT *, row_number() OVER (PARTITION BY experiment_id, user_id ORDER BY exposed_at, exposure_id) AS rn
    FROM x
),
units AS (
    SELECT experiment_id, user_id, variant, exposed_at AS first_exposed_at, ended_at FROM f WHERE rn = 1
),
o AS (SELECT DISTINCT order_id, user_id, order_date, amount, status FROM shop_orders),
w AS (
    SELECT u.experiment_id, u.user_id, o.order_id, o.amount, lower(trim(o.status)) AS st
    FROM units u JOIN o ON o.user_id = u.user_id AND o.order_date >= u.first_exposed_at
        AND (u.ended_at IS NULL OR o.order_date < u.ended_at)
),
per AS (
    SELECT u.experiment_id, u.user_id, u.variant,
           count(w.order_id) AS orders,
           count(CASE WHEN w.st = 'completed' THEN 1 END) AS completed,
           count(CASE WHEN w.st = 'refunded' THEN 1 END) AS refunded,
           coalesce(sum(CASE WHEN w.st = 'completed' THEN CAST(w.amount * 100 AS BIGINT) END), 0) AS rev,
           count(CASE WHEN w.st = 'completed' THEN w.amount END) AS n_amt
    FROM units u LEFT JOIN w ON w.experiment_id = u.experiment_id AND w.user_id = u.user_id
    GROUP BY u.experiment_id, u.user_id, u.variant
),
g AS (
    SELECT experiment_id, variant, count(*) AS users, sum(orders) AS orders, sum(completed) AS completed,
           sum(refunded) AS refunded, sum(rev) AS s1, sum(CAST(rev AS HUGEINT) * rev) AS s2, sum(n_amt) AS n_amt
    FROM per GROUP BY experiment_id, variant
)
SELECT experiment_id, variant, CAST(users AS BIGINT) AS users, CAST(orders AS BIGINT) AS orders,
       CAST(completed AS BIGINT) AS completed_orders,
       CASE WHEN n_amt > 0 THEN CAST(s1 AS DOUBLE) / (CAST(n_amt AS DOUBLE) * 100.0) END AS aov,
       CAST(s1 AS DOUBLE) / (CAST(users AS DOUBLE) * 100.0) AS revenue_per_user,
       CASE WHEN users >= 2 THEN CAST(users * s2 - s1 * s1 AS DOUBLE)
                                 / (CAST(users AS DOUBLE) * CAST(users - 1 AS DOUBLE) * 10000.0) END AS revenue_var,
       CASE WHEN orders > 0 THEN CAST(refunded AS DOUBLE) / CAST(orders AS DOUBLE) END AS refund_rate
FROM g
