-- ABC classes from cumulative revenue share of earlier-ranked products.
WITH pp AS (
    SELECT product_id, CAST(coalesce(sum(net_vnd), 0) AS DECIMAL(38,4)) AS revenue
    FROM fact_sales GROUP BY 1
),
r AS (
    SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS rank,
           coalesce(sum(revenue) OVER (ORDER BY revenue DESC, product_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
           sum(revenue) OVER () AS total
    FROM pp
)
SELECT product_id, CAST(rank AS BIGINT) AS rank, revenue,
       CASE WHEN total = 0 THEN NULL ELSE CAST(before AS DOUBLE) / CAST(total AS DOUBLE) END AS prior_share,
       CASE WHEN before < 0.80 * total THEN 'A' WHEN before < 0.95 * total THEN 'B' ELSE 'C' END AS class
FROM r
