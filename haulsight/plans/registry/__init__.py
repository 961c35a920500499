"""Shipment registry reads and create request processing."""
