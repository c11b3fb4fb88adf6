-- Shopper snapshot with every profile update applied in change order.
SELECT * FROM (
    WITH u AS (SELECT DISTINCT ON (update_id) * FROM profile_updates ),
    l AS (
        SELECT * FROM u
        QUALIFY row_number() OVER (PARTITION BY shopper_id ORDER BY changed_at DESC, update_id DESC) = 1
    ),
    d AS (SELECT shopper_id, bool_or(op = 'delete') AS any_delete FROM u GROUP BY 1),
    s AS (SELECT * FROM shoppers )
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
)
