-- Dangling references with their number of source rows.
SELECT 'line_order' AS "check", order_id AS ref_id, CAST(count(*) AS BIGINT) AS rows FROM order_lines
WHERE order_id NOT IN (SELECT order_id FROM shop_orders) GROUP BY 2
UNION ALL
SELECT 'order_shopper', shopper_id, count(*) FROM shop_orders
WHERE shopper_id IS NOT NULL AND shopper_id NOT IN (SELECT shopper_id FROM shoppers) GROUP BY 2
UNION ALL
SELECT 'line_product', product_id, count(*) FROM order_lines
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) GROUP BY 2
UNION ALL
SELECT 'event_product', product_id, count(*) FROM web_events
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) GROUP BY 2
UNION ALL
SELECT 'event_order', order_id, count(*) FROM web_events
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders) GROUP BY 2
UNION ALL
SELECT 'payment_order', order_id, count(*) FROM payments
WHERE order_id NOT IN (SELECT order_id FROM shop_orders) GROUP BY 2
UNION ALL
SELECT 'shipment_order', order_id, count(*) FROM shipments
WHERE order_id NOT IN (SELECT order_id FROM shop_orders) GROUP BY 2
