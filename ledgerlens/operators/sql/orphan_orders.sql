-- Orders whose user id is set but unknown to the user table.
SELECT DISTINCT o.*
FROM shop_orders o
WHERE o.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.user_id = o.user_id)
