-- uses: weather_verdicts
SELECT h.slot, h.city AS listed_city, w.*
FROM hub_cities AS h LEFT JOIN weather_verdicts AS w ON w.query_city = h.city
QUALIFY row_number() OVER (PARTITION BY h.slot ORDER BY w.fetched_at DESC, w.fetch_id DESC) = 1
