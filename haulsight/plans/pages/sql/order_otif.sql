-- uses: current_page_records
SELECT reference, count(*) AS shipments,
  count(*) FILTER (upper(status_code) = 'DELIVERED') AS delivered,
  count(*) FILTER (upper(status_code) = 'DELIVERED' AND delay_days = 0) = count(*) AS otif,
  max(delay_days) AS max_delay_days, coalesce(sum(total_charge), 0) AS total_charge
FROM current_page_records
WHERE reference <> ''
GROUP BY reference
