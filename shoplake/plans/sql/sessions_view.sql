-- Clean events with their session start (gap over 30 minutes starts a session).
WITH e AS (
    SELECT *,
           CASE WHEN lag(event_ts) OVER w IS NULL
                  OR epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) > 1800000000
                THEN 1 ELSE 0 END AS is_start
    FROM events_clean
    WINDOW w AS (PARTITION BY visitor_id ORDER BY event_ts, event_id)
),
n AS (
    SELECT *, sum(is_start) OVER (PARTITION BY visitor_id ORDER BY event_ts, event_id
                                  ROWS UNBOUNDED PRECEDING) AS sid
    FROM e
)
SELECT *, min(event_ts) OVER (PARTITION BY visitor_id, sid) AS session_start
FROM n
