-- uses: current_feed_rows, weather_at_booking
SELECT r.carrier, w.condition, count(*) AS deliveries,
  avg((f.delay_days > 0)::INTEGER) * 100 AS late_pct, avg(f.delay_days) AS avg_delay_days
FROM current_feed_rows AS f
JOIN shipment_registry AS r USING (shipment_id)
JOIN weather_at_booking AS w USING (shipment_id)
WHERE lower(f.status) = 'delivered' AND w.fetch_id IS NOT NULL
GROUP BY r.carrier, w.condition
