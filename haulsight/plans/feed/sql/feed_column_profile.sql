WITH cells AS (
  SELECT column_name, cell, count(*) OVER (PARTITION BY column_name, cell) AS copies,
    regexp_full_match(cell, '[\t-\r\x{85}\p{Z}]*') AS blank
  FROM raw_shipments
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (shipment_id, carrier, status, carrier_email,
    origin, destination, est_delivery, delay_days, cost_usd))
)
SELECT column_name,
  count(*) FILTER (cell IS NULL) AS null_count,
  count(*) FILTER (blank) AS blank_count,
  count(*) FILTER (NOT blank AND regexp_matches(cell, '^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]$'))
    AS padded_count,
  count(DISTINCT cell) AS distinct_count,
  max(length(cell)) AS max_length,
  first(cell ORDER BY copies DESC, cell) FILTER (cell IS NOT NULL) AS top_value
FROM cells
GROUP BY column_name
