-- Current-state order table from the change feed.
SELECT order_id, order_code, shopper_id, order_ts, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status, channel,
       payment_method, currency, ship_province_code, voucher_code, ship_fee, order_total,
       updated_at, source_lsn, first_seen_at, versions
FROM (
    SELECT *,
           min(updated_at) OVER (PARTITION BY order_id) AS first_seen_at,
           CAST(count(DISTINCT source_lsn) OVER (PARTITION BY order_id) AS BIGINT) AS versions
    FROM shop_orders
)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, source_lsn DESC) = 1
