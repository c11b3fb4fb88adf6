-- Per buyer: first/last order date, recency, orders, units, revenue.
WITH a AS (SELECT max(order_date) + 1 AS as_of FROM fact_sales)
SELECT shopper_id, min(order_date) AS first_order, max(order_date) AS last_order,
       CAST((SELECT as_of FROM a) - max(order_date) AS INTEGER) AS recency_days,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(net_vnd) AS DECIMAL(38,4)) AS revenue,
       CAST(sum(net_vnd) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value
FROM fact_sales WHERE shopper_id IS NOT NULL
GROUP BY shopper_id
