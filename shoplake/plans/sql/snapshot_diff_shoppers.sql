-- Shoppers inserted, deleted or changed between the two year-end snapshots.
WITH o AS (SELECT * FROM (
    WITH u AS (SELECT DISTINCT ON (update_id) * FROM profile_updates WHERE changed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
    l AS (
        SELECT * FROM u
        QUALIFY row_number() OVER (PARTITION BY shopper_id ORDER BY changed_at DESC, update_id DESC) = 1
    ),
    d AS (SELECT shopper_id, bool_or(op = 'delete') AS any_delete FROM u GROUP BY 1),
    s AS (SELECT * FROM shoppers WHERE signup_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00')
    SELECT coalesce(s.shopper_id, l.shopper_id) AS shopper_id,
           CASE WHEN l.shopper_id IS NOT NULL THEN l.email ELSE s.email END AS email,
           CASE WHEN s.shopper_id IS NOT NULL AND NOT coalesce(d.any_delete, false) THEN s.full_name END AS full_name,
           CASE WHEN s.shopper_id IS NOT NULL AND NOT coalesce(d.any_delete, false) THEN s.phone END AS phone,
           CASE WHEN s.shopper_id IS NOT NULL AND NOT coalesce(d.any_delete, false) THEN s.birth_date END AS birth_date,
           CASE WHEN s.shopper_id IS NOT NULL AND NOT coalesce(d.any_delete, false) THEN s.gender END AS gender,
           CASE WHEN l.shopper_id IS NOT NULL THEN l.province_code ELSE s.province_code END AS province_code,
           CASE WHEN s.shopper_id IS NOT NULL AND NOT coalesce(d.any_delete, false) THEN s.signup_ts END AS signup_ts,
           CASE WHEN s.shopper_id IS NOT NULL AND NOT coalesce(d.any_delete, false) THEN s.signup_channel END AS signup_channel,
           CASE WHEN l.shopper_id IS NOT NULL THEN l.tier ELSE s.tier END AS tier,
           CASE WHEN l.shopper_id IS NOT NULL THEN l.marketing_opt_in ELSE s.marketing_opt_in END AS marketing_opt_in,
           l.changed_at AS last_changed_at
    FROM s FULL JOIN l ON l.shopper_id = s.shopper_id
    LEFT JOIN d ON d.shopper_id = coalesce(s.shopper_id, l.shopper_id)
    WHERE l.op IS NULL OR l.op <> 'delete'
)),
n AS (SELECT * FROM (
    WITH u AS (SELECT DISTINCT ON (update_id) * FROM profile_updates WHERE changed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
    l AS (
        SELECT * FROM u
        QUALIFY row_number() OVER (PARTITION BY shopper_id ORDER BY changed_at DESC, update_id DESC) = 1
    ),
    d AS (SELECT shopper_id, bool_or(op = 'delete') AS any_delete FROM u GROUP BY 1),
    s AS (SELECT * FROM shoppers WHERE signup_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00')
    SELECT coalesce(s.shopper_id, l.shopper_id) AS shopper_id,
           CASE WHEN l.shopper_id IS NOT NULL THEN l.email ELSE s.email END AS email,
           CASE WHEN s.shopper_id IS NOT NULL AND NOT coalesce(d.any_delete, false) THEN s.full_name END AS full_name,
           CASE WHEN s.shopper_id IS NOT NULL AND NOT coalesce(d.any_delete, false) THEN s.phone END AS phone,
           CASE WHEN s.shopper_id IS NOT NULL AND NOT coalesce(d.any_delete, false) THEN s.birth_date END AS birth_date,
           CASE WHEN s.shopper_id IS NOT NULL AND NOT coalesce(d.any_delete, false) THEN s.gender END AS gender,
           CASE WHEN l.shopper_id IS NOT NULL THEN l.province_code ELSE s.province_code END AS province_code,
           CASE WHEN s.shopper_id IS NOT NULL AND NOT coalesce(d.any_delete, false) THEN s.signup_ts END AS signup_ts,
           CASE WHEN s.shopper_id IS NOT NULL AND NOT coalesce(d.any_delete, false) THEN s.signup_channel END AS signup_channel,
           CASE WHEN l.shopper_id IS NOT NULL THEN l.tier ELSE s.tier END AS tier,
           CASE WHEN l.shopper_id IS NOT NULL THEN l.marketing_opt_in ELSE s.marketing_opt_in END AS marketing_opt_in,
           l.changed_at AS last_changed_at
    FROM s FULL JOIN l ON l.shopper_id = s.shopper_id
    LEFT JOIN d ON d.shopper_id = coalesce(s.shopper_id, l.shopper_id)
    WHERE l.op IS NULL OR l.op <> 'delete'
)),
j AS (
    SELECT coalesce(o.shopper_id, n.shopper_id) AS shopper_id, o.shopper_id IS NULL AS ins, n.shopper_id IS NULL AS del,
           list_filter([
               CASE WHEN o.email IS DISTINCT FROM n.email THEN 'email' END,
               CASE WHEN o.province_code IS DISTINCT FROM n.province_code THEN 'province_code' END,
               CASE WHEN o.tier IS DISTINCT FROM n.tier THEN 'tier' END,
               CASE WHEN o.marketing_opt_in IS DISTINCT FROM n.marketing_opt_in THEN 'marketing_opt_in' END
           ], lambda x: x IS NOT NULL) AS diff
    FROM o FULL JOIN n ON n.shopper_id = o.shopper_id
)
SELECT shopper_id, CASE WHEN ins THEN 'inserted' WHEN del THEN 'deleted' ELSE 'changed' END AS change,
       CASE WHEN ins OR del THEN CAST([] AS VARCHAR[]) ELSE diff END AS changed_columns
FROM j WHERE ins OR del OR len(diff) > 0
