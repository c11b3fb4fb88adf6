-- Type-2 shopper versions over tier, province, opt-in and deletion.
WITH u AS (SELECT DISTINCT ON (update_id) * FROM profile_updates),
ch AS (
    SELECT shopper_id, signup_ts AS ts, CAST(-1 AS BIGINT) AS seq, tier, province_code, marketing_opt_in, false AS deleted
    FROM shoppers
    UNION ALL
    SELECT shopper_id, changed_at, update_id,
           CASE WHEN op = 'delete' THEN NULL ELSE tier END,
           CASE WHEN op = 'delete' THEN NULL ELSE province_code END,
           CASE WHEN op = 'delete' THEN NULL ELSE marketing_opt_in END,
           op = 'delete'
    FROM u
),
l AS (
    SELECT *, struct_pack(t := tier, p := province_code, o := marketing_opt_in, d := deleted) AS cur,
           lag(struct_pack(t := tier, p := province_code, o := marketing_opt_in, d := deleted))
             OVER (PARTITION BY shopper_id ORDER BY ts, seq) AS prev
    FROM ch
),
v AS (SELECT * FROM l WHERE prev IS NULL OR prev IS DISTINCT FROM cur)
SELECT shopper_id, CAST(row_number() OVER w AS INTEGER) AS version, tier, province_code, marketing_opt_in, deleted,
       ts AS valid_from, lead(ts) OVER w AS valid_to, lead(ts) OVER w IS NULL AS is_current
FROM v
WINDOW w AS (PARTITION BY shopper_id ORDER BY ts, seq)
