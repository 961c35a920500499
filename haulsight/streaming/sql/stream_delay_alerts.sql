-- uses: typed_clean_rows
SELECT shipment_id, line_id, feed_date, carrier, status, delay_days, cost_usd
FROM typed_clean_rows
WHERE delay_days > 3
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY line_id) = 1
