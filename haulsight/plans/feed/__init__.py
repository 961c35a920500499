"""The shipment feed: quality rules, KPIs and the state of each shipment."""
