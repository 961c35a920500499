"""Hub city weather: the dashboard and the impact of weather on deliveries."""
