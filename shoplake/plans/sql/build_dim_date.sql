-- Gap-free calendar over every local order and event date.
WITH d AS (
    SELECT CAST(timezone('UTC', order_ts) + INTERVAL 7 HOUR AS DATE) AS d FROM shop_orders UNION ALL SELECT CAST(timezone('UTC', event_ts) + INTERVAL 7 HOUR AS DATE) FROM web_events
),
c AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS date FROM d)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date, CAST(year(date) AS INTEGER) AS year,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(month(date) AS INTEGER) AS month,
       CAST(date_trunc('month', date) AS DATE) AS month_start, CAST(isoyear(date) AS INTEGER) AS iso_year,
       CAST(weekofyear(date) AS INTEGER) AS iso_week, CAST(isodow(date) AS INTEGER) AS iso_weekday,
       isodow(date) >= 6 AS is_weekend
FROM c
