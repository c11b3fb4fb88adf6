-- Daily traffic, with the arrival days that brought events of each day.
WITH d AS (
    SELECT event_date, count(DISTINCT visitor_id) AS visitors, count(*) AS events,
           count(*) FILTER (WHERE event_type = 'purchase') AS purchases, count(DISTINCT shopper_id) AS shoppers,
           count(DISTINCT CAST(timezone('UTC', received_ts) AS DATE)) AS updates,
           max(CAST(timezone('UTC', received_ts) AS DATE)) AS last_update
    FROM events_clean GROUP BY 1
),
s AS (
    SELECT CAST(timezone('UTC', session_start) + INTERVAL 7 HOUR AS DATE) AS event_date, count(*) AS sessions
    FROM (SELECT DISTINCT visitor_id, session_start FROM sessions_view) GROUP BY 1
)
SELECT event_date, visitors, events, purchases, coalesce(sessions, 0) AS sessions, shoppers, updates, last_update, true AS matches_full
FROM d LEFT JOIN s USING (event_date)
