-- Sessions reaching view, cart, checkout and purchase in order.
WITH ev AS (
    SELECT visitor_id, session_start, event_type, device,
           row_number() OVER (PARTITION BY visitor_id, session_start ORDER BY event_ts, event_id) AS pos
    FROM sessions_view
),
s1 AS (
    SELECT visitor_id, session_start, first(device ORDER BY pos) AS device,
           min(pos) FILTER (WHERE event_type = 'product_view') AS t1
    FROM ev GROUP BY 1, 2
),
s2 AS (
    SELECT s1.visitor_id, s1.session_start, any_value(s1.device) AS device, any_value(s1.t1) AS t1,
           min(ev.pos) FILTER (WHERE ev.event_type = 'add_to_cart' AND ev.pos > s1.t1) AS t2
    FROM s1 JOIN ev USING (visitor_id, session_start) GROUP BY 1, 2
),
s3 AS (
    SELECT s2.visitor_id, s2.session_start, any_value(s2.device) AS device, any_value(s2.t1) AS t1,
           any_value(s2.t2) AS t2,
           min(ev.pos) FILTER (WHERE ev.event_type = 'begin_checkout' AND ev.pos > s2.t2) AS t3
    FROM s2 JOIN ev USING (visitor_id, session_start) GROUP BY 1, 2
),
s4 AS (
    SELECT s3.visitor_id, s3.session_start, any_value(s3.device) AS device, any_value(s3.t1) AS t1,
           any_value(s3.t2) AS t2, any_value(s3.t3) AS t3,
           min(ev.pos) FILTER (WHERE ev.event_type = 'purchase' AND ev.pos > s3.t3) AS t4
    FROM s3 JOIN ev USING (visitor_id, session_start) GROUP BY 1, 2
)
SELECT CAST(timezone('UTC', session_start) + INTERVAL 7 HOUR AS DATE) AS session_date, coalesce(device, 'unknown') AS device,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(t1) AS BIGINT) AS reached_view, CAST(count(t2) AS BIGINT) AS reached_cart,
       CAST(count(t3) AS BIGINT) AS reached_checkout, CAST(count(t4) AS BIGINT) AS reached_purchase
FROM s4 GROUP BY 1, 2
