-- uses: flatten_weather
SELECT r.shipment_id, r.origin, w.fetch_id, w.fetched_at, w.condition, w.temp_c, w.wind_kph
FROM shipment_registry AS r
LEFT JOIN flatten_weather AS w ON w.query_city = r.origin
  AND w.fetched_at BETWEEN r.created_at - INTERVAL 24 HOUR AND r.created_at
QUALIFY row_number() OVER (
  PARTITION BY r.shipment_id ORDER BY w.fetched_at DESC, w.fetch_id DESC) = 1
