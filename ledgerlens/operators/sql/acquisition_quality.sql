-- Per registration month and traffic source: users, and what they did in their first 30 days.
WITH u AS (SELECT DISTINCT user_id, registration_date AS since, traffic_source FROM shop_users WHERE registration_date IS NOT NULL),
back AS (SELECT DISTINCT user_id FROM u JOIN shop_events USING (user_id)
         WHERE event_time >= since + INTERVAL 24 HOUR AND event_time < since + INTERVAL 720 HOUR),
spent AS (SELECT user_id, sum(amount) AS amount FROM u JOIN (SELECT DISTINCT order_id, user_id, order_date, amount, status FROM shop_orders) USING (user_id)
          WHERE lower(trim(status)) = 'completed' AND order_date >= since AND order_date < since + INTERVAL 720 HOUR GROUP BY user_id)
SELECT strftime(since, '%Y-%m') AS month, u.traffic_source, count(*) AS users, count(back.user_id) AS returning_users,
       count(spent.user_id) AS buyers, CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) / count(*) AS revenue_per_user
FROM u LEFT JOIN back USING (user_id) LEFT JOIN spent USING (user_id)
GROUP BY ALL
