-- uses: flatten_shipments
SELECT shipment_id, carrier_code, status_code, origin_city, total_charge FROM flatten_shipments
