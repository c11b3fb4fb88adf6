-- RFM scores from discrete quintile cuts, and a named segment.
WITH a AS (SELECT max(order_date) + 1 AS as_of FROM fact_sales),
cv AS (
    SELECT shopper_id, (SELECT as_of FROM a) - max(order_date) AS r,
           count(DISTINCT order_id) AS f, sum(net_vnd) AS m
    FROM fact_sales WHERE shopper_id IS NOT NULL GROUP BY 1
),
c AS (
    SELECT quantile_disc(r, [0.2, 0.4, 0.6, 0.8]) AS rc, quantile_disc(f, [0.2, 0.4, 0.6, 0.8]) AS fc,
           quantile_disc(m, [0.2, 0.4, 0.6, 0.8]) AS mc
    FROM cv
),
s AS (
    SELECT shopper_id,
           CAST(5 - ((r > rc[1])::INT + (r > rc[2])::INT + (r > rc[3])::INT + (r > rc[4])::INT) AS INTEGER) AS r_score,
           CAST(1 + (f > fc[1])::INT + (f > fc[2])::INT + (f > fc[3])::INT + (f > fc[4])::INT AS INTEGER) AS f_score,
           CAST(1 + (m > mc[1])::INT + (m > mc[2])::INT + (m > mc[3])::INT + (m > mc[4])::INT AS INTEGER) AS m_score
    FROM cv, c
)
SELECT *, CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'champion'
               WHEN r_score >= 3 AND f_score >= 3 THEN 'loyal'
               WHEN r_score >= 3 THEN 'occasional'
               WHEN f_score >= 3 THEN 'at_risk' ELSE 'dormant' END AS segment
FROM s
