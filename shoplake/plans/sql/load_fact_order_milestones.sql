-- First time of each status per order, and its latest version.
WITH s AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS st FROM shop_orders),
m AS (
    SELECT order_id, min(updated_at) FILTER (WHERE st = 'paid') AS paid_at,
           min(updated_at) FILTER (WHERE st = 'shipped') AS shipped_at, min(updated_at) FILTER (WHERE st = 'delivered') AS delivered_at,
           min(updated_at) FILTER (WHERE st = 'cancelled') AS cancelled_at, min(updated_at) FILTER (WHERE st = 'returned') AS returned_at
    FROM s GROUP BY 1
)
SELECT o.order_id, o.order_ts, o.status AS current_status, paid_at, shipped_at, delivered_at, cancelled_at, returned_at,
       (epoch_us(shipped_at) - epoch_us(o.order_ts)) / 3.6e9 AS hours_to_ship,
       (epoch_us(delivered_at) - epoch_us(o.order_ts)) / 3.6e9 AS hours_to_deliver
FROM cur_orders_view o JOIN m USING (order_id)
