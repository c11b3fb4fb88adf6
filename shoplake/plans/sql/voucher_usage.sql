-- Orders, buyers, revenue and mean order value per voucher code.
WITH o AS (
    SELECT coalesce(nullif(upper(trim(c.voucher_code)), ''), 'NONE') AS voucher, f.*
    FROM fact_orders f JOIN cur_orders_view c ON c.order_id = f.order_id
    WHERE f.lines > 0
)
SELECT voucher, CAST(count(*) AS BIGINT) AS orders, CAST(count(DISTINCT shopper_id) AS BIGINT) AS buyers,
       CAST(sum(net_vnd) AS DECIMAL(38,4)) AS revenue,
       CAST(sum(net_vnd) AS DOUBLE) / count(*) AS mean_order_value,
       min(order_date) AS first_used, max(order_date) AS last_used
FROM o GROUP BY 1
