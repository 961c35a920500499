-- uses: route_stats
SELECT row_number() OVER (ORDER BY shipment_count DESC, origin, destination) AS volume_rank,
  * EXCLUDE (origin, destination)
FROM route_stats
QUALIFY volume_rank <= 5
