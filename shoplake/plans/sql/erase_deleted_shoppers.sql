-- Deleted shoppers with events to scrub and orders kept.
WITH u AS (SELECT DISTINCT ON (update_id) * FROM profile_updates),
l AS (
    SELECT shopper_id, op, changed_at FROM u
    QUALIFY row_number() OVER (PARTITION BY shopper_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT l.shopper_id, l.changed_at AS deleted_at,
       CAST((SELECT count(*) FROM web_events w WHERE w.shopper_id = l.shopper_id) AS BIGINT) AS events_scrubbed,
       CAST((SELECT count(DISTINCT order_id) FROM shop_orders o WHERE o.shopper_id = l.shopper_id) AS BIGINT) AS orders_kept
FROM l WHERE l.op = 'delete'
