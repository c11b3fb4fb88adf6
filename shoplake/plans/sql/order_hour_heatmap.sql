-- Orders and revenue per local weekday and hour, all 168 slots.
WITH o AS (
    SELECT CAST(isodow(CAST(timezone('UTC', c.order_ts) + INTERVAL 7 HOUR AS DATE)) AS INTEGER) AS iso_weekday,
           CAST(hour(timezone('UTC', c.order_ts) + INTERVAL 7 HOUR) AS INTEGER) AS hour, f.net_vnd
    FROM fact_orders f JOIN cur_orders_view c ON c.order_id = f.order_id
    WHERE f.lines > 0
),
grid AS (
    SELECT CAST(d AS INTEGER) AS iso_weekday, CAST(h AS INTEGER) AS hour
    FROM range(1, 8) t(d), range(0, 24) u(h)
),
g AS (SELECT iso_weekday, hour, count(*) AS orders, sum(net_vnd) AS revenue FROM o GROUP BY 1, 2)
SELECT grid.iso_weekday, grid.hour, CAST(coalesce(g.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(g.revenue, 0) AS DECIMAL(38,4)) AS revenue,
       coalesce(g.orders, 0) / (SELECT count(*) FROM o) AS share
FROM grid LEFT JOIN g ON g.iso_weekday = grid.iso_weekday AND g.hour = grid.hour
