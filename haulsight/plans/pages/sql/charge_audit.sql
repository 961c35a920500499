-- uses: current_page_records
WITH bills AS (
  SELECT *, total_charge::DECIMAL(30, 8) - base_charge::DECIMAL(30, 8)
    - fuel_surcharge::DECIMAL(30, 8) - gst_charge::DECIMAL(30, 8) AS gap
  FROM current_page_records
)
SELECT shipment_id, carrier_code,
  CASE WHEN gap IS NULL THEN 'incomplete' WHEN gap > 0 THEN 'overbilled' ELSE 'underbilled' END
    AS problem,
  total_charge, gap::DOUBLE AS difference
FROM bills
WHERE gap IS NULL OR abs(gap) > 0.01
