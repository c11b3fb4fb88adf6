-- The order fact itself.
SELECT * FROM fact_orders
