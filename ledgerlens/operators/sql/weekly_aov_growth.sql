-- Mean order amount per Monday-based week and its change from the previous week with orders.
WITH o AS (SELECT DISTINCT order_id, order_date, amount FROM shop_orders),
w AS (
    SELECT strftime(order_date, '%Y-%W') AS week_num,
           SUM(CAST(amount * 100 AS BIGINT)) AS c, COUNT(amount) AS n
    FROM o GROUP BY 1
),
a AS (
    SELECT week_num,
           CASE WHEN n > 0 THEN sign(c) * ((2 * abs(c) + n) // (2 * n)) END AS ac
    FROM w
),
l AS (SELECT week_num, ac, LAG(ac) OVER (ORDER BY week_num ASC NULLS FIRST) AS pc FROM a)
SELECT week_num,
       CAST(ac AS DOUBLE) / 100 AS AOV,
       CAST(pc AS DOUBLE) / 100 AS prev_AOV,
       CASE WHEN pc IS NULL OR pc = 0 OR ac IS NULL THEN NULL
            ELSE CAST(sign(ac - pc) * sign(pc)
                      * ((2 * abs(10000 * (ac - pc)) + abs(pc)) // (2 * abs(pc))) AS DOUBLE) / 100
       END AS percent_change
FROM l
ORDER BY week_num ASC NULLS FIRST
