-- Every province code in use, with what is known about it.
WITH c AS (
    SELECT province_code AS code FROM provinces UNION SELECT ship_province_code FROM shop_orders
    UNION SELECT ship_province_code FROM shipments UNION SELECT province_code FROM shoppers UNION SELECT province_code FROM profile_updates
)
SELECT DISTINCT coalesce(code, 'unknown') AS province_code, coalesce(province_name, 'unknown') AS province_name,
       coalesce(area, 'unknown') AS area, is_city, population_k, p.province_code IS NOT NULL AS is_known
FROM c LEFT JOIN provinces p ON p.province_code = c.code
