-- Daily revenue over a gap-free calendar with trailing mean, MTD and YTD.
WITH d AS (
    SELECT order_date, sum(net_vnd) AS revenue FROM fact_sales GROUP BY 1
),
cal AS (
    SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM d
),
f AS (
    SELECT cal.date, CAST(coalesce(d.revenue, 0) AS DECIMAL(38,4)) AS revenue
    FROM cal LEFT JOIN d ON d.order_date = cal.date
)
SELECT date, revenue,
       CAST(avg(revenue) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) AS trailing_7d_mean,
       CAST(sum(revenue) OVER (PARTITION BY date_trunc('month', date) ORDER BY date) AS DECIMAL(38,4)) AS mtd,
       CAST(sum(revenue) OVER (PARTITION BY year(date) ORDER BY date) AS DECIMAL(38,4)) AS ytd
FROM f
