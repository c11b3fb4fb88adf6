-- Current lines with accepted flag and every failed rule.
WITH cl AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY updated_at DESC, source_lsn DESC) = 1
),
r AS (
    SELECT order_id, line_no, product_id, qty, unit_price, discount_amount, tax_rate, line_status, updated_at,
           list_filter([
               CASE WHEN coalesce(qty > 0, false) THEN NULL ELSE 'qty_positive' END,
               CASE WHEN product_id IN (SELECT product_id FROM products) THEN NULL ELSE 'product_known' END,
               CASE WHEN order_id IN (SELECT order_id FROM shop_orders) THEN NULL ELSE 'order_known' END,
               CASE WHEN coalesce(unit_price >= 0, false) THEN NULL ELSE 'price_valid' END,
               CASE WHEN discount_amount IS NULL
                      OR coalesce(discount_amount >= 0 AND discount_amount <= qty * unit_price, false)
                    THEN NULL ELSE 'discount_valid' END
           ], lambda x: x IS NOT NULL) AS failed_rules
    FROM cl
)
SELECT order_id, line_no, product_id, qty, unit_price, discount_amount, tax_rate, line_status, updated_at,
       len(failed_rules) = 0 AS accepted, failed_rules
FROM r
