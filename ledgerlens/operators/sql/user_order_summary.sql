-- Per buyer: order counts, completed orders, exact amounts, first and last order time.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE user_id IS NOT NULL)
SELECT user_id,
       CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(*) FILTER (WHERE lower(trim(status)) = 'completed') AS BIGINT) AS completed_orders,
       CAST(SUM(amount) AS DECIMAL(28, 2)) AS total_amount,
       CAST(SUM(amount) FILTER (WHERE lower(trim(status)) = 'completed') AS DECIMAL(28, 2)) AS completed_amount,
       MIN(order_date) AS first_order_at,
       MAX(order_date) AS last_order_at
FROM o
GROUP BY user_id
