"""Route network analysis for registered shipments."""
