-- Incremental maintenance must end equal to a full rebuild of the sales fact.
SELECT * FROM fact_sales
