-- One row per user and day with activity: events, first event's platform and source, purchase flag.
WITH e AS (
    SELECT DISTINCT event_id, user_id, event_time, event_type, platform, traffic_source
    FROM shop_events WHERE user_id IS NOT NULL
),
r AS (
    SELECT *, CAST(event_time AS DATE) AS visit_date,
           row_number() OVER (PARTITION BY user_id, CAST(event_time AS DATE)
                              ORDER BY event_time, event_id) AS rn
    FROM e
)
SELECT user_id, visit_date,
       max(CASE WHEN rn = 1 THEN platform END) AS platform,
       max(CASE WHEN rn = 1 THEN traffic_source END) AS traffic_source,
       CAST(COUNT(DISTINCT event_id) AS BIGINT) AS events,
       bool_or(event_type = 'purchase') AS converted
FROM r
GROUP BY user_id, visit_date
