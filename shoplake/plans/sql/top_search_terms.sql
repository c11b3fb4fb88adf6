-- Top normalized search terms per month with visitors and conversions.
WITH ev AS (
    SELECT *, row_number() OVER (PARTITION BY visitor_id, session_start ORDER BY event_ts, event_id) AS pos
    FROM sessions_view
),
lp AS (SELECT visitor_id, session_start, max(pos) AS last_p FROM ev WHERE event_type = 'purchase' GROUP BY 1, 2),
s AS (
    SELECT CAST(date_trunc('month', ev.event_date) AS DATE) AS month, ev.search_query AS term, ev.visitor_id,
           coalesce(ev.pos < lp.last_p, false) AS converting
    FROM ev LEFT JOIN lp USING (visitor_id, session_start)
    WHERE ev.event_type = 'search' AND ev.search_query IS NOT NULL
),
g AS (
    SELECT month, term, count(*) AS searches, count(DISTINCT visitor_id) AS visitors,
           count(*) FILTER (WHERE converting) AS converting
    FROM s GROUP BY 1, 2
)
SELECT month, CAST(rank AS INTEGER) AS rank, term, CAST(searches AS BIGINT) AS searches,
       CAST(visitors AS BIGINT) AS visitors, CAST(converting AS BIGINT) AS converting
FROM (SELECT *, row_number() OVER (PARTITION BY month ORDER BY searches DESC, term) AS rank FROM g)
WHERE rank <= 20
