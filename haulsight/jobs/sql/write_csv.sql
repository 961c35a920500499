SELECT * FROM shipment_registry
