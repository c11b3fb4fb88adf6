-- The sales fact itself.
SELECT * FROM fact_sales
