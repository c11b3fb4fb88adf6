-- Conversion by the variant that a visitor saw first, against variant A.
WITH e AS (
    SELECT *, CASE WHEN json_valid(props) AND json_type(props, '$.ab') = 'VARCHAR' THEN props ->> '$.ab' END AS variant
    FROM events_clean
),
f AS (
    SELECT visitor_id, variant, event_ts, event_id FROM e WHERE variant IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY event_ts, event_id) = 1
),
v AS (
    SELECT f.variant, f.visitor_id,
           bool_or(e.event_type = 'purchase' AND (e.event_ts, e.event_id) >= (f.event_ts, f.event_id)) AS buys,
           count(DISTINCT e.variant) > 1 AS switched
    FROM f JOIN e USING (visitor_id) GROUP BY ALL
),
s AS (
    SELECT variant, count(*) AS visitors, count(*) FILTER (WHERE buys) AS buyers, count(*) FILTER (WHERE switched) AS switched
    FROM v GROUP BY 1
),
j AS (
    SELECT s.*, s.buyers / s.visitors AS conversion, a.visitors AS n, a.buyers / a.visitors AS c,
           (s.buyers + a.buyers) / (s.visitors + a.visitors) AS q
    FROM s LEFT JOIN s a ON a.variant = 'A' AND s.variant <> 'A'
)
SELECT variant, visitors, buyers, conversion, conversion / nullif(c, 0) - 1 AS lift,
       (conversion - c) / nullif(sqrt(q * (1 - q) * (1 / visitors + 1 / n)), 0) AS z, switched
FROM j
