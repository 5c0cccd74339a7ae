WITH e AS (SELECT DISTINCT event_id, user_id, event_time, traffic_source FROM shop_events WHERE user_id IS NOT NULL),
v AS (SELECT user_id, event_time::DATE AS day, first(traffic_source ORDER BY event_time, event_id) AS traffic_source FROM e GROUP BY ALL),
o AS (SELECT DISTINCT order_id, user_id, order_date::DATE AS day, amount FROM shop_orders
      WHERE order_date IS NOT NULL AND amount IS NOT NULL AND lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'completed'),
j AS (SELECT o.*, v.traffic_source, count(*) OVER (PARTITION BY o.order_id) AS visits,
             row_number() OVER (PARTITION BY o.order_id ORDER BY v.day DESC) = 1 AS latest
      FROM o LEFT JOIN v ON v.user_id = o.user_id AND v.day BETWEEN o.day - 30 AND o.day)
SELECT strftime(day, '%Y-%m') AS month, traffic_source, count(*) FILTER (latest) AS last_visit_orders,
       coalesce(sum(amount) FILTER (latest), 0)::DECIMAL(28, 2) AS last_visit_revenue,
       sum(amount::DOUBLE / visits) AS shared_revenue
FROM j GROUP BY ALL
