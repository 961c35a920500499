-- uses: current_feed_rows
SELECT carrier, count(*) AS shipments,
  count(*) FILTER (lower(status) = 'delivered') AS delivered,
  count(*) FILTER (lower(status) = 'in_transit') AS in_transit,
  avg(on_time::INTEGER) * 100 AS otif_pct, avg(delay_days) AS avg_delay_days,
  coalesce(sum(cost_usd), 0) AS total_revenue
FROM current_feed_rows
WHERE carrier IS NOT NULL
GROUP BY carrier
