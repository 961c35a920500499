-- uses: journey_ends, current_page_records
WITH finished AS (
  SELECT carrier_code, transit_hours
  FROM journey_ends JOIN current_page_records USING (shipment_id)
  WHERE transit_hours >= 0
)
SELECT code, sla_days, count(transit_hours) AS trips,
  count(*) FILTER (transit_hours <= sla_days * 24) AS within_sla,
  within_sla / nullif(trips, 0) * 100 AS within_sla_pct,
  avg(transit_hours) AS avg_transit_hours, max(transit_hours) AS max_transit_hours
FROM carriers LEFT JOIN finished ON carrier_code = code
GROUP BY code, sla_days
