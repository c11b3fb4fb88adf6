-- Accounts sharing one normalized email, oldest account as survivor.
WITH s AS (
    SELECT shopper_id, signup_ts, nullif(nfc_normalize(lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))), '') AS email_norm FROM shoppers
),
g AS (
    SELECT email_norm, count(*) AS n, first(shopper_id ORDER BY signup_ts NULLS LAST, shopper_id) AS survivor_id
    FROM s WHERE email_norm IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
)
SELECT s.shopper_id, s.email_norm, g.survivor_id, CAST(g.n AS BIGINT) AS group_size
FROM s JOIN g USING (email_norm)
