-- Attempts, declines, captures and cancelled orders per method and month.
WITH p AS (
    SELECT coalesce(lower(regexp_replace(method, '^\s+|\s+$', '', 'g')), 'unknown') AS method, CAST(date_trunc('month', CAST(timezone('UTC', attempt_ts) + INTERVAL 7 HOUR AS DATE)) AS DATE) AS month, order_id, outcome
    FROM payments
)
SELECT p.method, p.month, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE outcome = 'declined') AS BIGINT) AS declined,
       CAST(count(*) FILTER (WHERE outcome = 'captured') AS BIGINT) AS captured,
       count(*) FILTER (WHERE outcome = 'declined') / count(*) AS decline_rate,
       CAST(count(DISTINCT p.order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT p.order_id) FILTER (WHERE o.status = 'cancelled') AS BIGINT) AS cancelled_orders
FROM p LEFT JOIN cur_orders_view o ON o.order_id = p.order_id
GROUP BY 1, 2
