-- Sessions, bounces and purchase sessions per landing path and source.
WITH s AS (
    SELECT visitor_id, session_start, count(*) AS events,
           count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
           first(page_url ORDER BY event_ts, event_id) AS landing_url,
           first(utm_source ORDER BY event_ts, event_id) AS utm_source
    FROM sessions_view GROUP BY 1, 2
),
p AS (
    SELECT coalesce(nullif(lower(regexp_extract(
               regexp_replace(landing_url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*', ''), '^([^?#]*)', 1)), ''), '/') AS path,
           coalesce(utm_source, 'direct') AS source, events, purchases
    FROM s
)
SELECT path, source, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE events = 1) AS BIGINT) AS bounces,
       count(*) FILTER (WHERE events = 1) / count(*) AS bounce_rate,
       CAST(count(*) FILTER (WHERE purchases > 0) AS BIGINT) AS purchase_sessions
FROM p GROUP BY 1, 2
