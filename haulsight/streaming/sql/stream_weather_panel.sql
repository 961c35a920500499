-- uses: weather_verdicts
WITH aged AS (
  SELECT *, row_number() OVER (
    PARTITION BY query_city ORDER BY fetched_at DESC, fetch_id DESC) AS age
  FROM weather_verdicts
)
SELECT slot, query_city, fetch_id, fetched_at, age > 1 AS stale, w.city, region, temp_c,
  condition, humidity_pct, wind_kph, pm2_5, tomorrow_max_c, tomorrow_min_c, tomorrow_outlook
FROM hub_cities AS h JOIN aged AS w ON w.query_city = h.city
WHERE rejection_reasons = ''
QUALIFY age = min(age) OVER (PARTITION BY slot)
