-- uses: register_shipments
SELECT * FROM register_shipments
