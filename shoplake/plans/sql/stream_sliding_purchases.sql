-- Purchases and buying visitors per one-hour window sliding every 15 minutes.
WITH p AS (SELECT visitor_id, event_ts, time_bucket(INTERVAL 15 MINUTE, event_ts) AS b FROM events_clean WHERE event_type = 'purchase'),
w AS (SELECT visitor_id, b - k * INTERVAL 15 MINUTE AS window_start FROM p, range(0, 4) t(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS purchases, CAST(count(DISTINCT visitor_id) AS BIGINT) AS visitors
FROM w GROUP BY 1, 2
