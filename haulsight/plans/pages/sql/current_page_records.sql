-- uses: flatten_shipments
SELECT * FROM flatten_shipments
WHERE shipment_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY shipment_id ORDER BY fetched_at DESC, page_id DESC, item_no DESC) = 1
