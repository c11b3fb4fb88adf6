-- One summary row per visitor session.
SELECT visitor_id, session_start, max(event_ts) AS session_end, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE event_type = 'product_view') AS BIGINT) AS product_views,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       first(shopper_id ORDER BY event_ts, event_id) FILTER (WHERE shopper_id IS NOT NULL) AS shopper_id,
       first(page_url ORDER BY event_ts, event_id) AS landing_url,
       first(utm_source ORDER BY event_ts, event_id) AS utm_source,
       first(device ORDER BY event_ts, event_id) AS device
FROM sessions_view
GROUP BY visitor_id, session_start
