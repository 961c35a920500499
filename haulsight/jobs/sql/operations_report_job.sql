-- uses: overall_kpis, carrier_kpis, top_routes, flag_delayed
SELECT 'overall' AS section, 1::BIGINT AS line_no, 'all' AS label, total_shipments AS shipments,
  overall_otif AS otif_pct, avg_delay AS avg_delay_days, total_revenue
FROM overall_kpis
UNION ALL
SELECT 'carrier', volume_rank, carrier, total_shipments, otif_pct, avg_delay_days, total_revenue
FROM carrier_kpis
UNION ALL
SELECT 'route', volume_rank, route, shipment_count, NULL, avg_delay_days, total_revenue
FROM top_routes
UNION ALL
SELECT 'flagged', 1, 'all', count(*), NULL, NULL, NULL FROM flag_delayed
