-- uses: current_feed_rows, current_page_records, vendor_verdicts
WITH newest AS (
  SELECT requested_id AS shipment_id,
    first(normalised_status ORDER BY polled_at DESC, poll_id DESC, source_vendor) AS status
  FROM vendor_verdicts
  WHERE normalised_status <> 'unknown'
  GROUP BY requested_id
)
SELECT shipment_id, lower(r.status) AS registry_status, lower(f.status) AS feed_status,
  lower(p.status_code) AS carrier_status, lower(v.status) AS vendor_status,
  list_count([registry_status, feed_status, carrier_status, vendor_status])::INTEGER AS sources,
  list_unique([registry_status, feed_status, carrier_status, vendor_status]) = 1 AS consistent
FROM shipment_registry AS r
LEFT JOIN current_feed_rows AS f USING (shipment_id)
LEFT JOIN current_page_records AS p USING (shipment_id)
LEFT JOIN newest AS v USING (shipment_id)
