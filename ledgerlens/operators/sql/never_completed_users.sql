-- Users with more than three orders, none with status exactly 'completed'.
WITH o AS (SELECT DISTINCT order_id, user_id, status FROM shop_orders)
SELECT user_id, CAST(COUNT(*) AS BIGINT) AS transaction_cnt
FROM o
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING COUNT(*) > 3 AND SUM(CASE WHEN status = 'completed' THEN 1 ELSE 0 END) = 0
