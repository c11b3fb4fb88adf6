-- Visitors with over 30 events in a UTC minute or a bot user agent.
WITH m AS (
    SELECT visitor_id, date_trunc('minute', event_ts) AS minute, count(*) AS n,
           bool_or(coalesce(contains(lower(CASE WHEN json_valid(props) THEN json_extract_string(props, '$.ua') END), 'bot'), false)) AS bot
    FROM events_clean GROUP BY 1, 2
),
v AS (
    SELECT visitor_id, CAST(sum(n) AS BIGINT) AS events, CAST(max(n) AS BIGINT) AS peak_per_minute, bool_or(bot) AS declared
    FROM m GROUP BY 1
)
SELECT *, CASE WHEN peak_per_minute > 30 AND declared THEN 'both' WHEN peak_per_minute > 30 THEN 'rate' ELSE 'agent' END AS reason
FROM v WHERE peak_per_minute > 30 OR declared
