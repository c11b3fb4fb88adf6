-- Three highest-revenue products per top-level category.
WITH pp AS (
    SELECT trim(split_part(p.category_path, ' > ', 1)) AS category, f.product_id, any_value(p.product_name) AS product_name,
           CAST(sum(f.net_vnd) AS DECIMAL(38,4)) AS revenue, CAST(sum(f.qty) AS BIGINT) AS units
    FROM fact_sales f LEFT JOIN products p ON p.product_id = f.product_id
    GROUP BY 1, 2
)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, product_name, revenue, units
FROM (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_id) AS rank
    FROM pp
)
WHERE rank <= 3
