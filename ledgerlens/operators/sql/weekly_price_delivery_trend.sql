-- Weekly orders, completed orders, mean amount and mean delivery cost per platform.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_date IS NOT NULL)
SELECT CAST(order_date AS DATE) - CAST(isodow(order_date) - 1 AS INTEGER) AS week_start, platform,
       CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(*) FILTER (WHERE lower(trim(status)) = 'completed') AS BIGINT) AS completed_orders,
       CAST(SUM(CAST(amount * 100 AS BIGINT)) AS DOUBLE) / (COUNT(amount) * 100.0) AS avg_amount,
       CAST(SUM(CAST(delivery_cost * 100 AS BIGINT)) AS DOUBLE) / (COUNT(delivery_cost) * 100.0) AS avg_delivery_cost
FROM o GROUP BY 1, 2
