-- uses: tracking_events
SELECT shipment_id, min(event_time) FILTER (event_type = 'PICKUP') AS picked_up_at,
  min(event_time) FILTER (event_type = 'DELIVERED') AS delivered_at,
  date_diff('second', picked_up_at, delivered_at) / 3600 AS transit_hours
FROM tracking_events
GROUP BY shipment_id
