-- Share of each monthly cohort active exactly 1, 7 and 30 whole days after registering.
WITH u AS (SELECT DISTINCT user_id, registration_date FROM shop_users),
e AS (SELECT DISTINCT user_id, event_time FROM shop_events WHERE user_id IS NOT NULL),
j AS (
    SELECT u.user_id,
           strftime(u.registration_date, '%Y-%m') AS cohort_month,
           CAST(trunc((epoch_us(e.event_time) - epoch_us(u.registration_date)) / 86400000000.0) AS BIGINT) AS d
    FROM u LEFT JOIN e ON u.user_id = e.user_id
),
c AS (
    SELECT cohort_month,
           COUNT(DISTINCT user_id) AS n,
           COUNT(DISTINCT CASE WHEN d = 1 THEN user_id END) AS a1,
           COUNT(DISTINCT CASE WHEN d = 7 THEN user_id END) AS a7,
           COUNT(DISTINCT CASE WHEN d = 30 THEN user_id END) AS a30
    FROM j
    GROUP BY cohort_month
)
SELECT cohort_month,
       CAST(n AS BIGINT) AS total_users,
       CAST((a1 * 20000 + n) // (2 * n) AS DOUBLE) / 100 AS retention_day1,
       CAST((a7 * 20000 + n) // (2 * n) AS DOUBLE) / 100 AS retention_day7,
       CAST((a30 * 20000 + n) // (2 * n) AS DOUBLE) / 100 AS retention_day30
FROM c
ORDER BY cohort_month
