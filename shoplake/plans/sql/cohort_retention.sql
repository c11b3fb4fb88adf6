-- Buyers by first-purchase month and months since, with cohort share.
WITH bm AS (
    SELECT DISTINCT shopper_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM fact_sales WHERE shopper_id IS NOT NULL
),
c AS (SELECT shopper_id, min(month) AS cohort_month FROM bm GROUP BY 1),
j AS (
    SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, bm.month) AS INTEGER) AS months_since, bm.shopper_id
    FROM bm JOIN c USING (shopper_id)
),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT j.cohort_month, j.months_since, CAST(count(*) AS BIGINT) AS buyers,
       CAST(sz.cohort_size AS BIGINT) AS cohort_size, count(*) / sz.cohort_size AS retention
FROM j JOIN sz USING (cohort_month)
GROUP BY j.cohort_month, j.months_since, sz.cohort_size
