-- Sales fact: one row per valid current order line (DuckDB dialect).
WITH cur_orders AS (
    SELECT * REPLACE (lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status)
    FROM shop_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY updated_at DESC, source_lsn DESC) = 1
),
cur_lines AS (
    SELECT *
    FROM order_lines
    QUALIFY row_number() OVER (
        PARTITION BY order_id, line_no ORDER BY updated_at DESC, source_lsn DESC) = 1
),
quotes AS (
    SELECT currency, rate_date, max(vnd_per_unit) AS vnd_per_unit
    FROM fx_rates GROUP BY currency, rate_date
),
lines AS (
    SELECT l.order_id, l.line_no, o.shopper_id, l.product_id, o.order_ts,
           CAST(timezone('UTC', o.order_ts) + INTERVAL 7 HOUR AS DATE) AS order_date,
           o.channel, o.currency, o.ship_province_code,
           l.qty,
           CAST(l.qty * l.unit_price AS DECIMAL(23,2)) AS gross,
           CAST(l.qty * l.unit_price - coalesce(l.discount_amount, 0) AS DECIMAL(24,2)) AS net,
           CAST((l.qty * l.unit_price - coalesce(l.discount_amount, 0)) * l.tax_rate AS DECIMAL(29,4)) AS tax,
           (l.line_status = 'returned' OR o.status = 'returned') AS is_returned
    FROM cur_lines l
    JOIN cur_orders o ON o.order_id = l.order_id
    WHERE l.qty > 0 AND l.line_status <> 'cancelled' AND o.status <> 'cancelled'
      AND l.product_id IN (SELECT product_id FROM products)
)
SELECT l.order_id, l.line_no, l.shopper_id, l.product_id, l.order_ts, l.order_date,
       l.channel, l.currency, l.ship_province_code, l.qty, l.gross, l.net, l.tax,
       CAST(CASE WHEN l.currency = 'VND' THEN 1 ELSE q.vnd_per_unit END AS DECIMAL(14,2)) AS rate,
       CAST(l.net * CASE WHEN l.currency = 'VND' THEN 1 ELSE q.vnd_per_unit END AS DECIMAL(38,4)) AS net_vnd,
       l.is_returned
FROM lines l
ASOF LEFT JOIN quotes q ON q.currency = l.currency AND l.order_date >= q.rate_date
