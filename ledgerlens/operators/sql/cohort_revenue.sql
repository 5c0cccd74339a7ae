WITH u AS (SELECT DISTINCT user_id, date_trunc('month', registration_date)::DATE AS cohort FROM shop_users WHERE registration_date IS NOT NULL),
o AS (SELECT DISTINCT order_id, user_id, date_trunc('month', order_date)::DATE AS month, amount,
             lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status
      FROM shop_orders WHERE order_date IS NOT NULL),
grid AS (SELECT cohort, count(*) AS cohort_users,
                unnest(range(0, datediff('month', cohort, (SELECT max(month) FROM o)) + 1)) AS month_n
         FROM u GROUP BY cohort),
r AS (SELECT cohort, datediff('month', cohort, month) AS month_n, sum(amount) AS revenue
      FROM u JOIN o USING (user_id) WHERE status = 'completed' GROUP BY ALL)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, g.month_n::INTEGER AS month_n, g.cohort_users,
       coalesce(r.revenue, 0)::DECIMAL(28, 2) AS revenue,
       (sum(coalesce(r.revenue, 0)) OVER w)::DECIMAL(28, 2) AS cumulative_revenue,
       (sum(coalesce(r.revenue, 0)) OVER w)::DOUBLE / g.cohort_users AS revenue_per_user
FROM grid g LEFT JOIN r ON r.cohort = g.cohort AND r.month_n = g.month_n
WINDOW w AS (PARTITION BY g.cohort ORDER BY g.month_n)
