-- uses: typed_clean_rows
SELECT grouping(feed_month, carrier, origin)::INTEGER AS rolled_up, feed_month, carrier, origin,
  count(*) AS shipments, avg(on_time::INTEGER) * 100 AS otif_pct,
  avg(delay_days) AS avg_delay_days, coalesce(sum(cost_usd), 0) AS total_revenue
FROM (SELECT *, date_trunc('month', feed_date)::DATE AS feed_month FROM typed_clean_rows)
GROUP BY CUBE (feed_month, carrier, origin)
HAVING count(*) > 0
