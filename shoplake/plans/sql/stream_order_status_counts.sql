-- Orders and summed order totals per current status.
SELECT status, CAST(count(*) AS BIGINT) AS orders,
       CAST(coalesce(sum(order_total), 0) AS DECIMAL(38,2)) AS order_total_sum
FROM cur_orders_view
GROUP BY status
