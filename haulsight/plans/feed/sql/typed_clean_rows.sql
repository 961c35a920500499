-- uses: feed_verdicts
SELECT line_id, feed_date, shipment_id, carrier, status, origin, destination,
  due AS est_delivery, delay AS delay_days, cost AS cost_usd,
  try_cast(delay AS DECIMAL(38, 6)) AS exact_delay, try_cast(cost AS DECIMAL(38, 6)) AS exact_cost,
  (lower(status) = 'delivered' AND delay = 0) IS TRUE AS on_time
FROM feed_verdicts
WHERE rejection_reasons = ''
