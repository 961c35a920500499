-- uses: current_feed_rows
SELECT shipment_id, line_id, feed_date, carrier, status, origin, destination, est_delivery,
  delay_days, cost_usd
FROM current_feed_rows
