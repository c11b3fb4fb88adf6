-- Revenue, cost and gross margin per category and quarter.
WITH g AS (
    SELECT trim(split_part(p.category_path, ' > ', 1)) AS category, CAST(date_trunc('quarter', f.order_date) AS DATE) AS quarter_start,
           sum(f.net_vnd) AS revenue,
           coalesce(sum(f.net_vnd) FILTER (WHERE p.unit_cost IS NOT NULL), 0) AS costed_revenue,
           coalesce(sum(f.qty * p.unit_cost) FILTER (WHERE p.unit_cost IS NOT NULL), 0) AS cost,
           count(*) FILTER (WHERE p.unit_cost IS NULL) AS uncosted_lines
    FROM fact_sales f LEFT JOIN products p ON p.product_id = f.product_id
    GROUP BY 1, 2
)
SELECT category, quarter_start, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       CAST(costed_revenue AS DECIMAL(38,4)) AS costed_revenue, CAST(cost AS DECIMAL(38,2)) AS cost,
       CAST(costed_revenue - cost AS DECIMAL(38,4)) AS margin,
       CASE WHEN costed_revenue = 0 THEN NULL
            ELSE CAST(costed_revenue - cost AS DOUBLE) / CAST(costed_revenue AS DOUBLE) END AS margin_rate,
       CAST(uncosted_lines AS BIGINT) AS uncosted_lines
FROM g
