SELECT * FROM shipment_registry WHERE status = 'delayed' AND carrier = 'ZEPHRUN'
