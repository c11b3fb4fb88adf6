-- Each purchase credited to the visitor's latest earlier touch within 7 days.
WITH e AS (
    SELECT *,
           last_value(CASE WHEN utm_source IS NOT NULL
                           THEN struct_pack(ts := event_ts, s := utm_source, m := utm_medium, c := utm_campaign) END
                      IGNORE NULLS)
             OVER (PARTITION BY visitor_id ORDER BY event_ts, event_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS t
    FROM events_clean
),
p AS (
    SELECT *, t IS NOT NULL AND epoch_us(event_ts) - epoch_us(t.ts) <= 604800000000 AS ok
    FROM e WHERE event_type = 'purchase'
)
SELECT event_id, order_id, visitor_id, event_ts AS purchase_ts,
       CASE WHEN ok THEN t.s ELSE 'direct' END AS source,
       CASE WHEN ok THEN t.m END AS medium, CASE WHEN ok THEN t.c END AS campaign,
       CASE WHEN ok THEN t.ts END AS touch_ts
FROM p
