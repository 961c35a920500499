-- uses: tracking_events
SELECT shipment_id, event_time, event_type, location FROM tracking_events
