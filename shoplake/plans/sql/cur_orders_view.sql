-- Current version of each order, status trimmed and lower-cased.
SELECT * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status)
FROM shop_orders
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY updated_at DESC, source_lsn DESC) = 1
