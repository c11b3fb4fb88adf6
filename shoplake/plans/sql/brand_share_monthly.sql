-- Brand share of its category's monthly revenue, with rank.
WITH b AS (
    SELECT trim(split_part(p.category_path, ' > ', 1)) AS category, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
           coalesce(nfc_normalize(lower(regexp_replace(p.brand, '^\s+|\s+$', '', 'g'))), 'unknown') AS brand,
           f.net_vnd
    FROM fact_sales f LEFT JOIN products p ON p.product_id = f.product_id
),
g AS (
    SELECT category, order_month, brand, CAST(sum(net_vnd) AS DECIMAL(38,4)) AS revenue
    FROM b GROUP BY 1, 2, 3
)
SELECT category, order_month, brand, revenue,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY category, order_month) AS DOUBLE) AS share,
       CAST(row_number() OVER (PARTITION BY category, order_month ORDER BY revenue DESC NULLS LAST, brand) AS INTEGER) AS rank
FROM g
