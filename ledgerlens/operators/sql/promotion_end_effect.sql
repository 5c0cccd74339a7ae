-- Orders, mean amount and mean delivery cost two weeks before and after each promotion's end.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_date IS NOT NULL),
p AS (SELECT promo_code, ends_at FROM promotions WHERE ends_at IS NOT NULL),
j AS (
    SELECT p.promo_code, o.amount, o.delivery_cost,
           o.order_date >= p.ends_at - INTERVAL 14 DAY AND o.order_date < p.ends_at AS b,
           o.order_date >= p.ends_at AND o.order_date < p.ends_at + INTERVAL 14 DAY AS a
    FROM p LEFT JOIN o ON o.order_date >= p.ends_at - INTERVAL 14 DAY AND o.order_date < p.ends_at + INTERVAL 14 DAY
)
SELECT promo_code,
       CAST(COUNT(*) FILTER (WHERE b) AS BIGINT) AS orders_before,
       CAST(COUNT(*) FILTER (WHERE a) AS BIGINT) AS orders_after,
       CAST(SUM(CAST(amount * 100 AS BIGINT)) FILTER (WHERE b) AS DOUBLE) / (COUNT(amount) FILTER (WHERE b) * 100.0) AS avg_amount_before,
       CAST(SUM(CAST(amount * 100 AS BIGINT)) FILTER (WHERE a) AS DOUBLE) / (COUNT(amount) FILTER (WHERE a) * 100.0) AS avg_amount_after,
       CAST(SUM(CAST(delivery_cost * 100 AS BIGINT)) FILTER (WHERE b) AS DOUBLE) / (COUNT(delivery_cost) FILTER (WHERE b) * 100.0) AS avg_delivery_before,
       CAST(SUM(CAST(delivery_cost * 100 AS BIGINT)) FILTER (WHERE a) AS DOUBLE) / (COUNT(delivery_cost) FILTER (WHERE a) * 100.0) AS avg_delivery_after
FROM j GROUP BY promo_code
