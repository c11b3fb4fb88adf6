-- Purchases, buying visitors and orders per tumbling UTC hour.
SELECT date_trunc('hour', event_ts) AS window_start, date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS purchases, CAST(count(DISTINCT visitor_id) AS BIGINT) AS visitors,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM events_clean WHERE event_type = 'purchase'
GROUP BY 1, 2
