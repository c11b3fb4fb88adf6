-- Monthly revenue, units, orders, buyers and mean order value by ship area.
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
       coalesce(p.area, 'unknown') AS area,
       CAST(sum(f.net_vnd) AS DECIMAL(38,4)) AS revenue,
       CAST(sum(f.qty) AS BIGINT) AS units,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT f.shopper_id) AS BIGINT) AS buyers,
       CAST(sum(f.net_vnd) AS DOUBLE) / count(DISTINCT f.order_id) AS avg_order_value
FROM fact_sales f
LEFT JOIN provinces p ON p.province_code = f.ship_province_code
GROUP BY ALL
