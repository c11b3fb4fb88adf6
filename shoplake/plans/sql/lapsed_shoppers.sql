-- Registered shoppers without a purchase in the 180 days up to as_of.
WITH a AS (SELECT max(order_date) + 1 AS as_of FROM fact_sales),
lo AS (SELECT shopper_id, max(order_date) AS last_order FROM fact_sales WHERE shopper_id IS NOT NULL GROUP BY 1)
SELECT s.shopper_id, CASE WHEN lo.last_order IS NULL THEN 'never_bought' ELSE 'lapsed' END AS label,
       lo.last_order, CAST((SELECT as_of FROM a) - lo.last_order AS INTEGER) AS days_since, s.signup_ts
FROM shoppers s LEFT JOIN lo USING (shopper_id)
WHERE lo.last_order IS NULL OR lo.last_order < (SELECT as_of FROM a) - 180
