WITH e AS (SELECT DISTINCT event_id, session_id, event_time, event_type, gateway, value FROM shop_events),
f AS (SELECT session_id, gateway, min(event_time) AS failed_at FROM e WHERE event_type = 'error' GROUP BY ALL),
c AS (SELECT f.failed_at, f.gateway,
             EXISTS (SELECT 1 FROM e WHERE e.session_id = f.session_id AND event_type = 'purchase' AND event_time > f.failed_at) AS recovered,
             (SELECT value FROM e WHERE e.session_id = f.session_id AND event_type = 'add_to_cart' AND event_time < f.failed_at
              ORDER BY event_time DESC, event_id DESC LIMIT 1) AS basket
      FROM f)
SELECT date_trunc('week', failed_at)::DATE AS week_start, gateway, count(*) AS failed, count(*) FILTER (recovered) AS recovered,
       count(*) FILTER (recovered) / count(*) AS recovery_rate, coalesce(sum(basket) FILTER (NOT recovered), 0)::DOUBLE AS lost_value
FROM c GROUP BY ALL
