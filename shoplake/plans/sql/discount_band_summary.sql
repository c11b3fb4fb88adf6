-- Lines, units, revenue and discount by discount depth and voucher use.
WITH l AS (
    SELECT f.*, coalesce(ol.discount_amount, 0) / f.gross AS depth,
           coalesce(length(trim(o.voucher_code)) > 0, false) AS voucher
    FROM fact_sales f
    JOIN cur_orders_view o ON o.order_id = f.order_id
    JOIN (SELECT * FROM order_lines QUALIFY row_number() OVER (
              PARTITION BY order_id, line_no ORDER BY updated_at DESC, source_lsn DESC) = 1) ol
      ON ol.order_id = f.order_id AND ol.line_no = f.line_no
    WHERE f.gross > 0
)
SELECT CASE WHEN depth = 0 THEN 'none' WHEN depth <= 0.10 THEN 'light'
            WHEN depth <= 0.25 THEN 'medium' ELSE 'deep' END AS band,
       voucher, CAST(count(*) AS BIGINT) AS lines, CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(net_vnd) AS DECIMAL(38,4)) AS revenue,
       CAST(sum((gross - net) * rate) AS DECIMAL(38,4)) AS discount_vnd
FROM l
GROUP BY 1, 2
