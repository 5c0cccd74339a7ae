-- Retention of each monthly cohort on every whole day 0 to 30 after registering.
WITH u AS (SELECT DISTINCT user_id, registration_date FROM shop_users),
e AS (SELECT DISTINCT user_id, event_time FROM shop_events WHERE user_id IS NOT NULL),
sizes AS (
    SELECT strftime(registration_date, '%Y-%m') AS cohort_month, COUNT(*) AS n
    FROM u GROUP BY 1
),
days AS (SELECT CAST(range AS INTEGER) AS day_n FROM range(0, 31)),
j AS (
    SELECT DISTINCT u.user_id, strftime(u.registration_date, '%Y-%m') AS cohort_month,
           CAST(trunc((epoch_us(e.event_time) - epoch_us(u.registration_date)) / 86400000000.0) AS BIGINT) AS d
    FROM u JOIN e ON u.user_id = e.user_id
),
act AS (
    SELECT cohort_month, d, COUNT(DISTINCT user_id) AS a FROM j GROUP BY 1, 2
)
SELECT s.cohort_month, days.day_n, CAST(s.n AS BIGINT) AS cohort_users,
       CAST(COALESCE(act.a, 0) AS BIGINT) AS active_users,
       CAST((COALESCE(act.a, 0) * 20000 + s.n) // (2 * s.n) AS DOUBLE) / 100 AS retention
FROM sizes s CROSS JOIN days
LEFT JOIN act ON act.cohort_month IS NOT DISTINCT FROM s.cohort_month AND act.d = days.day_n
ORDER BY 1, 2
