-- uses: tracking_events
SELECT shipment_id, event_time AS last_event_time, event_type AS last_event_type,
  location AS last_location,
  date_diff('second', event_time, TIMESTAMP '2025-04-01') / 3600 AS silent_hours
FROM tracking_events
WHERE event_time <= TIMESTAMP '2025-04-01'
WINDOW shipment AS (PARTITION BY shipment_id)
QUALIFY step_no = max(step_no) OVER shipment
  AND NOT bool_or(event_type = 'DELIVERED') OVER shipment AND silent_hours > 72
