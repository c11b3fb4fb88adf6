-- Current order totals and fees converted to VND at the local order date's rate.
WITH q AS (SELECT currency, rate_date, max(vnd_per_unit) AS r FROM fx_rates GROUP BY 1, 2),
o AS (SELECT order_id, currency, CAST(timezone('UTC', order_ts) + INTERVAL 7 HOUR AS DATE) AS order_date, order_total, ship_fee FROM cur_orders_view)
SELECT o.order_id, o.currency, o.order_date,
       CASE WHEN o.currency = 'VND' THEN o.order_date ELSE q.rate_date END AS rate_date,
       CAST(CASE WHEN o.currency = 'VND' THEN 1 ELSE q.r END AS DECIMAL(14,2)) AS rate,
       CAST(o.order_total * CASE WHEN o.currency = 'VND' THEN 1 ELSE q.r END AS DECIMAL(29,4)) AS total_vnd,
       CAST(o.ship_fee * CASE WHEN o.currency = 'VND' THEN 1 ELSE q.r END AS DECIMAL(27,4)) AS fee_vnd
FROM o ASOF LEFT JOIN q ON q.currency = o.currency AND o.order_date >= q.rate_date
