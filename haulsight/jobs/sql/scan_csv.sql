SELECT * FROM raw_shipments
