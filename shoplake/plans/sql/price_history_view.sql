-- Type-2 price versions per product from 2024-01-01.
WITH c AS (
    SELECT DISTINCT ON (change_id) * FROM price_changes
    WHERE product_id IN (SELECT product_id FROM products)
),
ch AS (
    SELECT product_id, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS ts, CAST(-1 AS BIGINT) AS seq,
           list_price, CAST(NULL AS DECIMAL(12,2)) AS sale_price
    FROM products
    UNION ALL
    SELECT product_id, effective_ts, change_id, list_price, sale_price FROM c
),
l AS (
    SELECT *, struct_pack(l := list_price, s := sale_price) AS cur,
           lag(struct_pack(l := list_price, s := sale_price)) OVER (PARTITION BY product_id ORDER BY ts, seq) AS prev
    FROM ch
),
v AS (SELECT * FROM l WHERE prev IS NULL OR prev IS DISTINCT FROM cur)
SELECT product_id, CAST(row_number() OVER w - 1 AS INTEGER) AS version, list_price, sale_price,
       coalesce(sale_price, list_price) AS effective_price, ts AS valid_from, lead(ts) OVER w AS valid_to
FROM v
WINDOW w AS (PARTITION BY product_id ORDER BY ts, seq)
