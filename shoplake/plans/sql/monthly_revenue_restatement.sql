-- Revenue per month from the rows known at its close, rebuilt for every month, and from all rows.
WITH months AS (
    SELECT DISTINCT date_trunc('month', timezone('UTC', order_ts) + INTERVAL 7 HOUR) AS m FROM shop_orders
),
closes AS (SELECT CAST(m AS DATE) AS m, timezone('UTC', m + INTERVAL 1 MONTH - INTERVAL 7 HOUR) AS closed FROM months),
o AS (
    SELECT c.m, s.* FROM shop_orders s JOIN closes c ON s.updated_at < c.closed
    QUALIFY row_number() OVER (PARTITION BY c.m, order_id ORDER BY updated_at DESC, source_lsn DESC) = 1
),
l AS (
    SELECT c.m, s.* FROM order_lines s JOIN closes c ON s.updated_at < c.closed
    QUALIFY row_number() OVER (PARTITION BY c.m, order_id, line_no ORDER BY updated_at DESC, source_lsn DESC) = 1
),
sold AS (
    SELECT o.m, o.order_id, o.currency, CAST(timezone('UTC', o.order_ts) + INTERVAL 7 HOUR AS DATE) AS order_date,
           l.qty * l.unit_price - coalesce(l.discount_amount, 0) AS net
    FROM o JOIN l ON l.m = o.m AND l.order_id = o.order_id
    WHERE l.qty > 0 AND l.line_status <> 'cancelled' AND lower(regexp_replace(o.status, '^\s+|\s+$', '', 'g')) <> 'cancelled'
      AND l.product_id IN (SELECT product_id FROM products)
      AND date_trunc('month', timezone('UTC', o.order_ts) + INTERVAL 7 HOUR) = o.m
),
quotes AS (SELECT currency, rate_date, max(vnd_per_unit) AS rate FROM fx_rates GROUP BY ALL),
reported AS (
    SELECT s.m, s.order_id, coalesce(sum(s.net * CASE WHEN s.currency = 'VND' THEN 1 ELSE q.rate END), 0) AS v
    FROM sold s ASOF LEFT JOIN quotes q ON q.currency = s.currency AND s.order_date >= q.rate_date
    GROUP BY ALL
),
present AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, order_id, coalesce(sum(net_vnd), 0) AS v FROM fact_sales GROUP BY ALL
),
j AS (
    SELECT coalesce(r.m, p.m) AS order_month, coalesce(r.v, 0) AS r, coalesce(p.v, 0) AS p
    FROM reported r FULL JOIN present p ON p.m = r.m AND p.order_id = r.order_id
)
SELECT order_month, sum(r) AS reported_revenue, sum(p) AS current_revenue, sum(p - r) AS restated,
       count(*) FILTER (WHERE p <> r) AS changed_orders
FROM j GROUP BY 1
