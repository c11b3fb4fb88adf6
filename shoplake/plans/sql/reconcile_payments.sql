-- Payment state of each current order.
WITH p AS (
    SELECT order_id, count(*) AS attempts, count(*) FILTER (WHERE outcome = 'declined') AS declined,
           coalesce(sum(amount) FILTER (WHERE outcome = 'captured'), 0)
             - coalesce(sum(amount) FILTER (WHERE outcome = 'refunded'), 0) AS paid
    FROM payments GROUP BY 1
),
j AS (
    SELECT o.order_id, o.status, o.order_total, CAST(coalesce(p.paid, 0) AS DECIMAL(24,2)) AS paid,
           CAST(coalesce(p.attempts, 0) AS BIGINT) AS attempts, CAST(coalesce(p.declined, 0) AS BIGINT) AS declined
    FROM cur_orders_view o LEFT JOIN p USING (order_id)
)
SELECT *, CASE WHEN status = 'cancelled' AND paid = 0 THEN 'cancelled_unpaid'
               WHEN paid = 0 THEN 'unpaid' WHEN order_total IS NULL THEN 'unknown_total'
               WHEN abs(paid - order_total) <= 0.01 THEN 'paid'
               WHEN paid < order_total THEN 'underpaid' ELSE 'overpaid' END AS state
FROM j
