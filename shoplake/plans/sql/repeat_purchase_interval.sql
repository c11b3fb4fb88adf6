-- Days between consecutive orders per category of the later order's largest line.
WITH top AS (
    SELECT f.order_id, f.shopper_id, f.order_ts, trim(split_part(p.category_path, ' > ', 1)) AS category
    FROM fact_sales f LEFT JOIN products p ON p.product_id = f.product_id
    WHERE f.shopper_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f.order_id
                               ORDER BY f.net_vnd DESC NULLS LAST, f.line_no) = 1
),
g AS (
    SELECT category,
           CAST(timezone('UTC', order_ts) + INTERVAL 7 HOUR AS DATE) - CAST(timezone('UTC', lag(order_ts) OVER (PARTITION BY shopper_id ORDER BY order_ts, order_id)) + INTERVAL 7 HOUR AS DATE) AS gap_days
    FROM top
)
SELECT category, CAST(count(*) AS BIGINT) AS gaps, avg(gap_days) AS mean_gap_days,
       CAST(quantile_disc(gap_days, 0.5) AS INTEGER) AS median_gap_days,
       CAST(count(*) FILTER (WHERE gap_days = 0) AS BIGINT) AS same_day
FROM g WHERE gap_days IS NOT NULL GROUP BY 1
