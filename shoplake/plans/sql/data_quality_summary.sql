-- Rows, exact repeats, required nulls and invalid codes per raw table.
WITH t AS (
    SELECT 'web_events' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM web_events)) AS exact_repeats,
           count(*) FILTER (WHERE event_id IS NULL OR visitor_id IS NULL) AS required_nulls,
           count(*) FILTER (WHERE NOT coalesce(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) IN ('page_view', 'product_view', 'search', 'add_to_cart', 'remove_from_cart', 'begin_checkout', 'purchase'), false)) AS code, 'bad_event_type' AS code_check
    FROM web_events
    UNION ALL
    SELECT 'shop_orders', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)),
           count(*) FILTER (WHERE order_id IS NULL OR order_code IS NULL),
           count(*) FILTER (WHERE NOT coalesce(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled', 'returned'), false)), 'bad_status'
    FROM shop_orders
    UNION ALL
    SELECT 'order_lines', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)),
           count(*) FILTER (WHERE order_id IS NULL OR line_no IS NULL),
           count(*) FILTER (WHERE coalesce(qty <= 0, true)), 'bad_qty'
    FROM order_lines
    UNION ALL
    SELECT 'shoppers', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers)),
           count(*) FILTER (WHERE shopper_id IS NULL OR email IS NULL),
           count(*) FILTER (WHERE regexp_replace(email, '^\s+|\s+$', '', 'g') IS NULL OR length(regexp_replace(email, '^\s+|\s+$', '', 'g')) - length(replace(regexp_replace(email, '^\s+|\s+$', '', 'g'), '@', '')) <> 1), 'bad_email'
    FROM shoppers
    UNION ALL
    SELECT 'profile_updates', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM profile_updates)),
           count(*) FILTER (WHERE update_id IS NULL OR shopper_id IS NULL), NULL, NULL
    FROM profile_updates
    UNION ALL
    SELECT 'products', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)),
           count(*) FILTER (WHERE product_id IS NULL OR sku IS NULL), NULL, NULL
    FROM products
    UNION ALL
    SELECT 'price_changes', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM price_changes)),
           count(*) FILTER (WHERE change_id IS NULL OR product_id IS NULL), NULL, NULL
    FROM price_changes
    UNION ALL
    SELECT 'payments', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)),
           count(*) FILTER (WHERE payment_id IS NULL OR order_id IS NULL), NULL, NULL
    FROM payments
    UNION ALL
    SELECT 'shipments', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shipments)),
           count(*) FILTER (WHERE shipment_id IS NULL OR order_id IS NULL),
           count(*) FILTER (WHERE coalesce(delivered_ts < shipped_ts, false)), 'delivered_before_shipped'
    FROM shipments
)
SELECT table_name, 'rows' AS "check", CAST(rows AS BIGINT) AS failed FROM t
UNION ALL SELECT table_name, 'exact_repeats', CAST(exact_repeats AS BIGINT) FROM t
UNION ALL SELECT table_name, 'required_nulls', CAST(required_nulls AS BIGINT) FROM t
UNION ALL SELECT table_name, code_check, CAST(code AS BIGINT) FROM t WHERE code_check IS NOT NULL
