-- uses: feed_verdicts
SELECT line_id, feed_date, shipment_id, carrier, status, carrier_email, origin, destination,
  est_delivery, delay_days, cost_usd, rejection_reasons
FROM feed_verdicts
