-- uses: route_stats
SELECT origin, destination, most_used_carrier FROM route_stats
