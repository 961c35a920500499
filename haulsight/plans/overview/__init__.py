"""Consolidated shipment views across all source systems."""
