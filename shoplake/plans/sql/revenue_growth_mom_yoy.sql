-- Monthly category revenue against one and twelve months earlier.
WITH mth AS (
    SELECT trim(split_part(p.category_path, ' > ', 1)) AS category, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
           CAST(sum(f.net_vnd) AS DECIMAL(38,4)) AS revenue
    FROM fact_sales f LEFT JOIN products p ON p.product_id = f.product_id
    GROUP BY 1, 2
)
SELECT a.category, a.order_month, a.revenue, b.revenue AS prev_month, c.revenue AS prev_year,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
            ELSE CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1 END AS mom_growth,
       CASE WHEN c.revenue IS NULL OR c.revenue = 0 THEN NULL
            ELSE CAST(a.revenue AS DOUBLE) / CAST(c.revenue AS DOUBLE) - 1 END AS yoy_growth
FROM mth a
LEFT JOIN mth b ON b.category IS NOT DISTINCT FROM a.category
               AND b.order_month = CAST(a.order_month - INTERVAL 1 MONTH AS DATE)
LEFT JOIN mth c ON c.category IS NOT DISTINCT FROM a.category
               AND c.order_month = CAST(a.order_month - INTERVAL 12 MONTH AS DATE)
