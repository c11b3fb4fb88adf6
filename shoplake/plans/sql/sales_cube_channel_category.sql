-- Revenue cube over channel and top-level category.
WITH l AS (
    SELECT coalesce(f.channel, 'unknown') AS channel, trim(split_part(p.category_path, ' > ', 1)) AS category, f.net_vnd, f.qty
    FROM fact_sales f LEFT JOIN products p ON p.product_id = f.product_id
)
SELECT CAST(grouping(channel, category) AS INTEGER) AS grouping_id, channel, category,
       CAST(sum(net_vnd) AS DECIMAL(38,4)) AS revenue,
       CAST(sum(qty) AS BIGINT) AS units,
       CAST(count(*) AS BIGINT) AS lines
FROM l
GROUP BY CUBE (channel, category)
