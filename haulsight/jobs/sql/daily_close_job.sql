-- uses: typed_clean_rows
SELECT feed_date, carrier, count(*) AS total_shipments,
  count(*) FILTER (lower(status) = 'delivered') AS delivered,
  count(*) FILTER (lower(status) = 'in_transit') AS in_transit,
  round_even(count(*) FILTER (on_time) / count(*) * 100 * 10, 0) / 10 AS otif_pct,
  printf('%.1f', sum(exact_delay)::DOUBLE / count(*))::DOUBLE AS avg_delay_days,
  trunc(max(delay_days))::BIGINT AS max_delay_days,
  printf('%.2f', coalesce(sum(exact_cost), 0)::DOUBLE)::DOUBLE AS total_revenue,
  printf('%.2f', sum(exact_cost)::DOUBLE / count(cost_usd))::DOUBLE AS avg_cost_per_ship
FROM typed_clean_rows
WHERE carrier IS NOT NULL
GROUP BY feed_date, carrier
