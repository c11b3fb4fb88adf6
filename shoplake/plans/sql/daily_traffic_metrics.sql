-- Daily visitors, events, purchases, sessions and shoppers.
WITH d AS (
    SELECT event_date, CAST(count(DISTINCT visitor_id) AS BIGINT) AS visitors, CAST(count(*) AS BIGINT) AS events,
           CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
           CAST(count(DISTINCT shopper_id) AS BIGINT) AS shoppers
    FROM events_clean GROUP BY 1
),
s AS (
    SELECT CAST(timezone('UTC', session_start) + INTERVAL 7 HOUR AS DATE) AS event_date, count(*) AS sessions
    FROM (SELECT DISTINCT visitor_id, session_start FROM sessions_view) GROUP BY 1
)
SELECT d.event_date, d.visitors, d.events, d.purchases, CAST(coalesce(s.sessions, 0) AS BIGINT) AS sessions, d.shoppers
FROM d LEFT JOIN s USING (event_date)
