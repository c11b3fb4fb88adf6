-- Order revenue split equally over the visitor's touches in the prior 7 days.
WITH p AS (
    SELECT e.event_id, e.visitor_id, e.event_ts, f.net_vnd
    FROM events_clean e JOIN fact_orders f ON f.order_id = e.order_id AND f.lines > 0
    WHERE e.event_type = 'purchase'
    QUALIFY row_number() OVER (PARTITION BY e.order_id ORDER BY e.event_ts, e.event_id) = 1
),
t AS (SELECT event_id, visitor_id, event_ts, utm_source, utm_campaign FROM events_clean WHERE utm_source IS NOT NULL),
pairs AS (
    SELECT p.event_id AS pid, p.net_vnd, t.utm_source AS source, t.utm_campaign AS campaign
    FROM p JOIN t ON t.visitor_id = p.visitor_id
     AND (t.event_ts < p.event_ts OR (t.event_ts = p.event_ts AND t.event_id < p.event_id))
     AND epoch_us(p.event_ts) - epoch_us(t.event_ts) <= 604800000000
),
n AS (SELECT pid, count(*) AS n FROM pairs GROUP BY 1),
credit AS (
    SELECT source, campaign, 1 AS is_touch, 1.0 / n.n AS o, CAST(net_vnd AS DOUBLE) / n.n AS r
    FROM pairs JOIN n USING (pid)
    UNION ALL
    SELECT 'direct', NULL, 0, 1.0, CAST(net_vnd AS DOUBLE)
    FROM p WHERE event_id NOT IN (SELECT pid FROM n)
)
SELECT source, campaign, CAST(sum(is_touch) AS BIGINT) AS touches, sum(o) AS credited_orders,
       sum(r) AS credited_revenue
FROM credit GROUP BY 1, 2
