-- uses: typed_clean_rows
SELECT count(*) AS total_shipments,
  printf('%.2f', coalesce(sum(exact_cost), 0)::DOUBLE)::DOUBLE AS total_revenue,
  printf('%.1f', count(*) FILTER (on_time) / greatest(count(*), 1) * 100)::DOUBLE AS overall_otif,
  coalesce(printf('%.1f', sum(exact_delay)::DOUBLE / count(*))::DOUBLE, 0) AS avg_delay
FROM typed_clean_rows
