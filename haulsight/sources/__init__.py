"""Readers and writers for declared tables, CSV and JSON files, and incrementally loaded tables."""
