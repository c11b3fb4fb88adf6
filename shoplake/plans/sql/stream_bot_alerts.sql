-- Visitors with more than 30 events in one UTC clock minute.
SELECT visitor_id, date_trunc('minute', event_ts) AS minute_start, CAST(count(*) AS BIGINT) AS events
FROM events_clean GROUP BY 1, 2 HAVING count(*) > 30
