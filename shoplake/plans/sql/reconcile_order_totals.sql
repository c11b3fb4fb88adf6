-- Header total against ship fee plus non-cancelled current lines.
WITH cl AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY updated_at DESC, source_lsn DESC) = 1
),
s AS (
    SELECT order_id, count(*) AS n,
           sum(qty * unit_price - coalesce(discount_amount, 0)) FILTER (WHERE line_status <> 'cancelled') AS net
    FROM cl GROUP BY 1
),
j AS (
    SELECT o.order_id, o.currency, o.order_total,
           CAST(coalesce(o.ship_fee, 0) + coalesce(s.net, 0) AS DECIMAL(38,2)) AS computed, s.n
    FROM cur_orders_view o LEFT JOIN s USING (order_id)
)
SELECT order_id, currency, order_total, computed, CAST(order_total - computed AS DECIMAL(38,2)) AS diff,
       CASE WHEN order_total IS NULL THEN 'no_total' WHEN n IS NULL THEN 'no_lines'
            WHEN abs(order_total - computed) <= 0.01 THEN 'match' ELSE 'mismatch' END AS label
FROM j
