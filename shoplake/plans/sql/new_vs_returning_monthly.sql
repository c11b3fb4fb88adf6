-- Monthly buyers and revenue split into new, returning and guests.
WITH l AS (SELECT shopper_id, CAST(date_trunc('month', order_date) AS DATE) AS month, net_vnd FROM fact_sales),
fm AS (SELECT shopper_id, min(month) AS first_month FROM l WHERE shopper_id IS NOT NULL GROUP BY 1)
SELECT month,
       CAST(count(DISTINCT l.shopper_id) FILTER (WHERE l.month = fm.first_month) AS BIGINT) AS new_buyers,
       CAST(count(DISTINCT l.shopper_id) FILTER (WHERE l.month > fm.first_month) AS BIGINT) AS returning_buyers,
       CAST(coalesce(sum(net_vnd) FILTER (WHERE l.month = fm.first_month), 0) AS DECIMAL(38,4)) AS new_revenue,
       CAST(coalesce(sum(net_vnd) FILTER (WHERE l.month > fm.first_month), 0) AS DECIMAL(38,4)) AS returning_revenue,
       CAST(coalesce(sum(net_vnd) FILTER (WHERE l.shopper_id IS NULL), 0) AS DECIMAL(38,4)) AS guest_revenue
FROM l LEFT JOIN fm USING (shopper_id)
GROUP BY month
