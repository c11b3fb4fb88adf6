-- Product pairs bought in the same order with support, confidence, lift.
WITH b AS (SELECT DISTINCT order_id, product_id FROM fact_sales),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
c AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1),
p AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS pair_orders
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
    GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT product_a, product_b, CAST(pair_orders AS BIGINT) AS pair_orders,
       CAST(ca.orders AS BIGINT) AS orders_a, CAST(cb.orders AS BIGINT) AS orders_b,
       pair_orders / n.n AS support,
       pair_orders / ca.orders AS confidence_ab, pair_orders / cb.orders AS confidence_ba,
       (pair_orders / n.n) / ((ca.orders / n.n) * (cb.orders / n.n)) AS lift
FROM p JOIN c ca ON ca.product_id = p.product_a JOIN c cb ON cb.product_id = p.product_b, n
