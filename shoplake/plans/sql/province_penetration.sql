-- Buyers per thousand inhabitants and revenue per buyer by province and year.
WITH g AS (
    SELECT f.ship_province_code AS province_code, CAST(year(f.order_date) AS INTEGER) AS year,
           count(DISTINCT f.shopper_id) AS buyers, sum(f.net_vnd) AS revenue
    FROM fact_sales f JOIN provinces p ON p.province_code = f.ship_province_code
    GROUP BY 1, 2
)
SELECT g.province_code, p.province_name, p.area, g.year, CAST(g.buyers AS BIGINT) AS buyers,
       CAST(g.revenue AS DECIMAL(38,4)) AS revenue,
       CASE WHEN p.population_k IS NULL OR p.population_k = 0 THEN NULL ELSE g.buyers / p.population_k END AS buyers_per_1000,
       CASE WHEN g.buyers = 0 THEN NULL ELSE CAST(g.revenue AS DOUBLE) / g.buyers END AS revenue_per_buyer
FROM g JOIN provinces p ON p.province_code = g.province_code
