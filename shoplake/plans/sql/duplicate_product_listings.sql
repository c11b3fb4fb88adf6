-- Listings that are one product under equal normalized name, brand, category.
WITH p AS (
    SELECT product_id, nfc_normalize(lower(regexp_replace(regexp_replace(product_name, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'))) AS name_norm, coalesce(nfc_normalize(lower(regexp_replace(regexp_replace(brand, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'))), '') AS brand_norm,
           category_path, is_active
    FROM products
),
g AS (
    SELECT name_norm, brand_norm, category_path, min(product_id) AS canonical_id, count(*) AS n,
           count(*) FILTER (WHERE is_active) AS a
    FROM p GROUP BY 1, 2, 3 HAVING count(*) >= 2
)
SELECT p.product_id, g.canonical_id, p.name_norm, p.brand_norm, CAST(g.n AS BIGINT) AS group_size,
       CAST(g.a AS BIGINT) AS active_in_group
FROM p JOIN g USING (name_norm, brand_norm, category_path)
