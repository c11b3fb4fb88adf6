-- Arrival lag percentiles and late arrivals per local event day.
WITH r AS (SELECT DISTINCT * FROM web_events WHERE event_ts IS NOT NULL AND received_ts IS NOT NULL),
l AS (SELECT CAST(timezone('UTC', event_ts) + INTERVAL 7 HOUR AS DATE) AS event_date, (epoch_us(received_ts) - epoch_us(event_ts)) / 1e6 AS lag_s FROM r)
SELECT event_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(quantile_disc(lag_s, 0.5) AS DOUBLE) AS p50_lag_s, CAST(quantile_disc(lag_s, 0.99) AS DOUBLE) AS p99_lag_s,
       CAST(count(*) FILTER (WHERE lag_s > 3600) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE lag_s < 0) AS BIGINT) AS negative
FROM l GROUP BY 1
