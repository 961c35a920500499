-- uses: typed_clean_rows
SELECT * FROM typed_clean_rows
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY feed_date DESC, line_id DESC) = 1
