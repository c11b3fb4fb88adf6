-- Mean and discrete p50/p90/p99 of order value per channel and year.
WITH o AS (
    SELECT coalesce(channel, 'unknown') AS channel, CAST(year(order_date) AS INTEGER) AS year, net_vnd
    FROM fact_orders WHERE lines > 0
)
SELECT channel, year, CAST(count(*) AS BIGINT) AS orders, avg(CAST(net_vnd AS DOUBLE)) AS mean_value,
       CAST(quantile_disc(net_vnd, 0.5) AS DECIMAL(38,4)) AS p50,
       CAST(quantile_disc(net_vnd, 0.9) AS DECIMAL(38,4)) AS p90,
       CAST(quantile_disc(net_vnd, 0.99) AS DECIMAL(38,4)) AS p99
FROM o GROUP BY 1, 2
