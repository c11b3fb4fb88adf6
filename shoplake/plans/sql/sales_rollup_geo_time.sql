-- Revenue and distinct orders with subtotals over area > province > year.
WITH l AS (
    SELECT coalesce(p.area, 'unknown') AS area,
           coalesce(f.ship_province_code, 'unknown') AS province,
           CAST(year(f.order_date) AS INTEGER) AS year, f.order_id, f.net_vnd
    FROM fact_sales f LEFT JOIN provinces p ON p.province_code = f.ship_province_code
)
SELECT CASE grouping(area, province, year) WHEN 0 THEN 'year' WHEN 1 THEN 'province'
            WHEN 3 THEN 'area' ELSE 'total' END AS level,
       area, province, year,
       CAST(sum(net_vnd) AS DECIMAL(38,4)) AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM l
GROUP BY ROLLUP (area, province, year)
