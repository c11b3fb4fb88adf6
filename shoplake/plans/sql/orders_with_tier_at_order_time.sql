-- Each current order with the shopper version valid at order time.
SELECT o.order_id, o.shopper_id, o.order_ts,
       CASE WHEN NOT h.deleted THEN h.tier END AS tier,
       CASE WHEN NOT h.deleted THEN h.province_code END AS province_code,
       coalesce(NOT h.deleted, false) AS matched
FROM cur_orders_view o
LEFT JOIN shopper_history_view h
  ON h.shopper_id = o.shopper_id AND h.valid_from <= o.order_ts AND (h.valid_to IS NULL OR o.order_ts < h.valid_to)
WHERE o.shopper_id IS NOT NULL
