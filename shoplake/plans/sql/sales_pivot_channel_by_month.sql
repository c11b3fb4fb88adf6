-- Monthly revenue with one column per channel.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CAST(coalesce(sum(net_vnd) FILTER (WHERE channel = 'web'), 0) AS DECIMAL(38,4)) AS web,
       CAST(coalesce(sum(net_vnd) FILTER (WHERE channel = 'app'), 0) AS DECIMAL(38,4)) AS app,
       CAST(coalesce(sum(net_vnd) FILTER (WHERE channel = 'marketplace'), 0) AS DECIMAL(38,4)) AS marketplace,
       CAST(coalesce(sum(net_vnd) FILTER (WHERE channel IS NULL OR channel NOT IN ('web', 'app', 'marketplace')), 0) AS DECIMAL(38,4)) AS other,
       CAST(coalesce(sum(net_vnd), 0) AS DECIMAL(38,4)) AS total
FROM fact_sales
GROUP BY 1
