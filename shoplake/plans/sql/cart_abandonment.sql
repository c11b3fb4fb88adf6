-- Daily cart sessions without a purchase and their cart value at list price.
WITH s AS (
    SELECT v.visitor_id, v.session_start,
           bool_or(v.event_type = 'add_to_cart') AS has_cart,
           bool_or(v.event_type = 'purchase') AS has_purchase,
           sum(p.list_price) FILTER (WHERE v.event_type = 'add_to_cart') AS cart_value
    FROM sessions_view v LEFT JOIN products p ON p.product_id = v.product_id
    GROUP BY 1, 2
)
SELECT CAST(timezone('UTC', session_start) + INTERVAL 7 HOUR AS DATE) AS session_date, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE has_cart) AS BIGINT) AS cart_sessions,
       CAST(count(*) FILTER (WHERE has_cart AND NOT has_purchase) AS BIGINT) AS abandoned,
       CASE WHEN count(*) FILTER (WHERE has_cart) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE has_cart AND NOT has_purchase) / count(*) FILTER (WHERE has_cart) END AS rate,
       CAST(coalesce(sum(cart_value) FILTER (WHERE has_cart AND NOT has_purchase), 0) AS DECIMAL(38,2)) AS abandoned_value
FROM s GROUP BY 1
