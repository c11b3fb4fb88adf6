-- The ten products that share most sessions with each product.
WITH v AS (
    SELECT DISTINCT visitor_id, session_start, product_id FROM sessions_view
    WHERE event_type = 'product_view' AND product_id IS NOT NULL
),
p AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sessions
    FROM v a JOIN v b ON a.visitor_id = b.visitor_id AND a.session_start = b.session_start AND a.product_id <> b.product_id
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT product_a, CAST(row_number() OVER (PARTITION BY product_a ORDER BY sessions DESC, product_b) AS INTEGER) AS rank, product_b, sessions
FROM p QUALIFY rank <= 10
