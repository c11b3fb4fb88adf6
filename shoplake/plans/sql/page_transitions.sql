-- Moves between event types within sessions, with entries and exits.
WITH e AS (
    SELECT event_type,
           lag(event_type) OVER w AS prev_type, lead(event_type) OVER w AS next_type
    FROM sessions_view
    WINDOW w AS (PARTITION BY visitor_id, session_start ORDER BY event_ts, event_id)
),
m AS (
    SELECT coalesce(prev_type, 'entry') AS from_type, event_type AS to_type FROM e
    UNION ALL
    SELECT event_type, 'exit' FROM e WHERE next_type IS NULL
),
c AS (SELECT from_type, to_type, count(*) AS moves FROM m GROUP BY 1, 2)
SELECT from_type, to_type, CAST(moves AS BIGINT) AS moves,
       moves / sum(moves) OVER (PARTITION BY from_type) AS share
FROM c
