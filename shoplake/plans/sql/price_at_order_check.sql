-- VND sale lines against the catalog price valid at order time.
WITH cl AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY updated_at DESC, source_lsn DESC) = 1
),
j AS (
    SELECT f.order_id, f.line_no, f.product_id, f.order_ts, cl.unit_price, h.effective_price AS catalog_price
    FROM fact_sales f
    JOIN cl ON cl.order_id = f.order_id AND cl.line_no = f.line_no
    LEFT JOIN price_history_view h
      ON h.product_id = f.product_id AND h.valid_from <= f.order_ts AND (h.valid_to IS NULL OR f.order_ts < h.valid_to)
    WHERE f.currency = 'VND'
)
SELECT *, CASE WHEN catalog_price IS NULL OR catalog_price = 0 THEN NULL
               ELSE CAST(unit_price AS DOUBLE) / CAST(catalog_price AS DOUBLE) END AS ratio,
       CASE WHEN catalog_price IS NULL THEN 'no_price'
            WHEN unit_price < 0.9 * catalog_price THEN 'below'
            WHEN unit_price > 1.1 * catalog_price THEN 'above' ELSE 'ok' END AS flag
FROM j
