"""Shipment records, bills and scans from the carrier platform's JSON export."""
