-- Weekly payment errors per gateway and error code with their share of the week.
WITH e AS (SELECT DISTINCT event_id, event_time, gateway, error_code FROM shop_events WHERE event_type = 'error'),
g AS (
    SELECT CAST(event_time AS DATE) - CAST(isodow(event_time) - 1 AS INTEGER) AS week_start,
           gateway, error_code, COUNT(*) AS errors
    FROM e GROUP BY 1, 2, 3
)
SELECT week_start, gateway, error_code, CAST(errors AS BIGINT) AS errors,
       CAST(errors AS DOUBLE) / SUM(errors) OVER (PARTITION BY week_start) AS share_of_week
FROM g
