-- Hours from order to shipment and to delivery per carrier and ship month.
WITH s AS (
    SELECT s.carrier, CAST(date_trunc('month', CAST(timezone('UTC', s.shipped_ts) + INTERVAL 7 HOUR AS DATE)) AS DATE) AS ship_month,
           (epoch_us(s.shipped_ts) - epoch_us(o.order_ts)) / 3600000000.0 AS ship_hours,
           (epoch_us(s.delivered_ts) - epoch_us(s.shipped_ts)) / 3600000000.0 AS deliver_hours
    FROM shipments s JOIN cur_orders_view o ON o.order_id = s.order_id
    WHERE s.shipped_ts IS NOT NULL
),
b AS (SELECT *, (ship_hours < 0 OR coalesce(deliver_hours < 0, false)) AS bad FROM s)
SELECT carrier, ship_month, CAST(count(*) AS BIGINT) AS shipments,
       CAST(count(deliver_hours) AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS bad_gaps,
       avg(ship_hours) FILTER (WHERE NOT bad) AS mean_ship_hours,
       avg(deliver_hours) FILTER (WHERE NOT bad) AS mean_deliver_hours,
       median(deliver_hours) FILTER (WHERE NOT bad) AS median_deliver_hours
FROM b GROUP BY 1, 2
