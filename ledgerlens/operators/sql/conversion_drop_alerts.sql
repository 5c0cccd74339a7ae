-- Days on which a platform's visit conversion fell to 85% or less of the same weekday a week earlier.
WITH e AS (
    SELECT DISTINCT event_id, user_id, event_time, event_type, platform, traffic_source
    FROM shop_events WHERE user_id IS NOT NULL
),
r AS (
    SELECT *, CAST(event_time AS DATE) AS visit_date,
           row_number() OVER (PARTITION BY user_id, CAST(event_time AS DATE)
                              ORDER BY event_time, event_id) AS rn
    FROM e
),
visits AS (
    SELECT user_id, visit_date,
           max(CASE WHEN rn = 1 THEN platform END) AS platform,
           max(CASE WHEN rn = 1 THEN traffic_source END) AS traffic_source,
           bool_or(event_type = 'purchase') AS converted
    FROM r GROUP BY user_id, visit_date
),
d AS (
    SELECT visit_date, platform, count(CASE WHEN converted THEN 1 END) / count(*) AS rate
    FROM visits GROUP BY visit_date, platform
)
SELECT cur.platform, cur.visit_date, cur.rate, prev.rate AS rate_week_before,
       cur.rate / prev.rate - 1 AS rel_change
FROM d cur JOIN d prev
  ON prev.platform = cur.platform AND prev.visit_date = cur.visit_date - INTERVAL 7 DAY
WHERE prev.rate > 0 AND cur.rate <= 0.85 * prev.rate
