-- Accepted events, first arrival per event_id, normalized.
SELECT event_id, visitor_id, shopper_id, event_ts, received_ts,
       lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS event_type,
       page_url, utm_source, utm_medium, utm_campaign, product_id, order_id,
       nullif(nfc_normalize(lower(regexp_replace(regexp_replace(search_query, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'))), '') AS search_query,
       device, props,
       CASE WHEN props IS NULL THEN NULL
            WHEN json_valid(props) THEN json_type(props) = 'OBJECT' ELSE false END AS props_ok,
       CAST(timezone('UTC', event_ts) + INTERVAL 7 HOUR AS DATE) AS event_date
FROM web_events
WHERE event_id IS NOT NULL AND visitor_id IS NOT NULL AND event_ts IS NOT NULL
  AND lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) IN ('page_view', 'product_view', 'search', 'add_to_cart',
                                    'remove_from_cart', 'begin_checkout', 'purchase')
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
