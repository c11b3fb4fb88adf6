-- Promotions within 2024 and 2025 against the product's sales on all other days.
WITH p AS (
    SELECT *, greatest(valid_from, TIMESTAMPTZ '2024-01-01 00:00:00+00') AS a,
           least(coalesce(valid_to, TIMESTAMPTZ '2026-01-01 00:00:00+00'), TIMESTAMPTZ '2026-01-01 00:00:00+00') AS b
    FROM price_history_view WHERE sale_price IS NOT NULL
),
promo AS (SELECT *, (epoch_us(b) - epoch_us(a)) / 86400000000.0 AS days FROM p WHERE b > a),
s AS (SELECT * FROM fact_sales WHERE order_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND order_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
during AS (
    SELECT o.product_id, o.version, sum(s.qty) AS units, sum(s.net_vnd) AS revenue
    FROM promo o JOIN s ON s.product_id = o.product_id AND s.order_ts >= o.a AND s.order_ts < o.b GROUP BY ALL
),
rest AS (
    SELECT s.product_id, sum(s.qty) AS units FROM s
    WHERE NOT EXISTS (SELECT 1 FROM promo o WHERE o.product_id = s.product_id AND s.order_ts >= o.a AND s.order_ts < o.b)
    GROUP BY ALL
),
free AS (SELECT product_id, 731 - sum(days) AS days FROM promo GROUP BY 1),
r AS (
    SELECT o.product_id, o.version, o.sale_price, o.days, CAST(coalesce(d.units, 0) AS BIGINT) AS units,
           coalesce(d.revenue, 0) AS revenue,
           CASE WHEN f.days > 1e-9 THEN coalesce(rest.units, 0) / f.days END AS regular_daily_units
    FROM promo o LEFT JOIN during d USING (product_id, version) JOIN free f USING (product_id) LEFT JOIN rest USING (product_id)
)
SELECT *, units / days / nullif(regular_daily_units, 0) - 1 AS uplift FROM r
