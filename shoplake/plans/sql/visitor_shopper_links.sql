-- Each visitor mapped to the shopper it most often logged in as.
WITH c AS (SELECT visitor_id, shopper_id, count(*) AS n FROM events_clean GROUP BY 1, 2),
v AS (
    SELECT visitor_id,
           first(shopper_id ORDER BY n DESC, shopper_id) FILTER (WHERE shopper_id IS NOT NULL) AS shopper_id,
           CAST(count(shopper_id) AS BIGINT) AS shoppers,
           CAST(coalesce(sum(n) FILTER (WHERE shopper_id IS NULL), 0) AS BIGINT) AS anonymous_events
    FROM c GROUP BY 1
),
f AS (SELECT visitor_id, min(event_ts) AS first_login FROM events_clean WHERE shopper_id IS NOT NULL GROUP BY 1)
SELECT v.visitor_id, v.shopper_id, v.shoppers, v.anonymous_events, f.first_login
FROM v JOIN f USING (visitor_id)
