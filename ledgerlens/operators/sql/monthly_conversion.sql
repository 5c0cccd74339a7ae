-- Conversion per registration month, users counted once per joined order row.
WITH u AS (SELECT DISTINCT user_id, registration_date FROM shop_users),
o AS (SELECT DISTINCT order_id, user_id FROM shop_orders),
j AS (
    SELECT strftime(u.registration_date, '%Y-%m') AS month, u.user_id AS uid, o.user_id AS buyer
    FROM u LEFT JOIN o ON u.user_id = o.user_id
)
SELECT month,
       CAST(COUNT(uid) AS BIGINT) AS total_users,
       CAST(COUNT(DISTINCT buyer) AS BIGINT) AS total_buyers,
       CAST((COUNT(DISTINCT buyer) * 20000 + COUNT(uid)) // (2 * COUNT(uid)) AS DOUBLE) / 100 AS conversion_rate
FROM j
GROUP BY month
ORDER BY month
