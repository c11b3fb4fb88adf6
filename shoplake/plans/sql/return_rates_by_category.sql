-- Returned share of lines, units and revenue per category.
WITH g AS (
    SELECT trim(split_part(p.category_path, ' > ', 1)) AS category,
           count(*) AS lines, sum(f.qty) AS units, sum(f.net_vnd) AS revenue,
           count(*) FILTER (WHERE f.is_returned) AS returned_lines,
           coalesce(sum(f.qty) FILTER (WHERE f.is_returned), 0) AS returned_units,
           coalesce(sum(f.net_vnd) FILTER (WHERE f.is_returned), 0) AS returned_revenue
    FROM fact_sales f LEFT JOIN products p ON p.product_id = f.product_id
    GROUP BY 1
)
SELECT category, CAST(lines AS BIGINT) AS lines, CAST(units AS BIGINT) AS units,
       CAST(revenue AS DECIMAL(38,4)) AS revenue, CAST(returned_lines AS BIGINT) AS returned_lines,
       CAST(returned_units AS BIGINT) AS returned_units,
       CAST(returned_revenue AS DECIMAL(38,4)) AS returned_revenue,
       CASE WHEN lines = 0 THEN NULL ELSE returned_lines / lines END AS line_rate,
       CASE WHEN units = 0 THEN NULL ELSE returned_units / units END AS unit_rate,
       CASE WHEN revenue = 0 THEN NULL ELSE CAST(returned_revenue AS DOUBLE) / CAST(revenue AS DOUBLE) END AS revenue_rate,
       CAST(revenue - returned_revenue AS DECIMAL(38,4)) AS net_revenue
FROM g
