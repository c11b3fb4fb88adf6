-- One row per current order with line totals, payments and shipments.
WITH sl AS (
    SELECT order_id, count(*) AS lines, sum(qty) AS units, sum(net) AS net, sum(net_vnd) AS net_vnd
    FROM fact_sales GROUP BY order_id
),
pay AS (
    SELECT order_id,
           sum(amount) FILTER (WHERE outcome = 'captured') AS captured,
           sum(amount) FILTER (WHERE outcome = 'refunded') AS refunded
    FROM payments GROUP BY order_id
),
sh AS (
    SELECT order_id, count(*) AS shipments, max(delivered_ts) AS delivered_at
    FROM shipments GROUP BY order_id
)
SELECT o.order_id, o.shopper_id, CAST(timezone('UTC', o.order_ts) + INTERVAL 7 HOUR AS DATE) AS order_date, o.status, o.channel,
       o.currency, o.order_total, o.ship_fee,
       CAST(coalesce(sl.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(sl.units, 0) AS BIGINT) AS units,
       CAST(coalesce(sl.net, 0) AS DECIMAL(34,2)) AS net,
       CAST(coalesce(sl.net_vnd, 0) AS DECIMAL(38,4)) AS net_vnd,
       CAST(coalesce(pay.captured, 0) AS DECIMAL(24,2)) AS captured,
       CAST(coalesce(pay.refunded, 0) AS DECIMAL(24,2)) AS refunded,
       CAST(coalesce(sh.shipments, 0) AS BIGINT) AS shipments,
       sh.delivered_at
FROM cur_orders_view o
LEFT JOIN sl ON sl.order_id = o.order_id
LEFT JOIN pay ON pay.order_id = o.order_id
LEFT JOIN sh ON sh.order_id = o.order_id
