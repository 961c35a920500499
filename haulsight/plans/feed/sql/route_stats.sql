-- uses: typed_clean_rows
WITH counted AS (
  SELECT *, count(carrier) OVER (PARTITION BY origin, destination, carrier) AS uses
  FROM typed_clean_rows
  WHERE origin IS NOT NULL AND destination IS NOT NULL
)
SELECT origin, destination, origin || ' -> ' || destination AS route, count(*) AS shipment_count,
  printf('%.1f', sum(exact_delay)::DOUBLE / count(*))::DOUBLE AS avg_delay_days,
  printf('%.2f', coalesce(sum(exact_cost), 0)::DOUBLE)::DOUBLE AS total_revenue,
  coalesce(first(carrier ORDER BY uses DESC, carrier), 'Unknown') AS most_used_carrier
FROM counted
GROUP BY origin, destination
