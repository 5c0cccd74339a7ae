-- Ten countries with most distinct registered users in calendar year 2024.
WITH u AS (SELECT DISTINCT user_id, country, registration_date FROM shop_users),
c AS (
    SELECT country, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS user_cnt
    FROM u
    WHERE registration_date >= TIMESTAMP '2024-01-01 00:00:00'
      AND registration_date < TIMESTAMP '2025-01-01 00:00:00'
    GROUP BY country
)
SELECT CAST(row_number() OVER (ORDER BY user_cnt DESC, country ASC NULLS LAST) AS INTEGER) AS rank_no,
       country, user_cnt
FROM c
ORDER BY user_cnt DESC, country ASC NULLS LAST
LIMIT 10
