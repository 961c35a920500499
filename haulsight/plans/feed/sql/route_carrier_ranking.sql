-- uses: current_feed_rows
SELECT origin, destination, carrier, count(*) AS deliveries,
  count(*) FILTER (on_time) / count(*) * 100 AS on_time_pct, avg(cost_usd) AS avg_cost,
  row_number() OVER (PARTITION BY origin, destination
    ORDER BY on_time_pct DESC, deliveries DESC, carrier) AS route_rank
FROM current_feed_rows
WHERE lower(status) = 'delivered'
  AND origin IS NOT NULL AND destination IS NOT NULL AND carrier IS NOT NULL
GROUP BY origin, destination, carrier
HAVING count(*) >= 5
