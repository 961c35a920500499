-- uses: flatten_weather
WITH seen AS (
  SELECT query_city, fetched_at::DATE AS target_date,
    if(json_exists(doc, '$.current.temp_c'), temp_c, NULL) AS degrees,
    if(json_exists(doc, '$.current.condition.text'), condition, NULL) AS sky
  FROM flatten_weather
  JOIN (SELECT DISTINCT fetch_id, if(json_valid(payload), payload, NULL) AS doc
    FROM weather_payloads) USING (fetch_id)
), observed AS (
  SELECT query_city, target_date, count(*) AS n, max(degrees) AS observed_max_c,
    min(degrees) AS observed_min_c, first(sky ORDER BY votes DESC, sky) AS observed_condition
  FROM (SELECT *, count(sky) OVER (PARTITION BY query_city, target_date, sky) AS votes FROM seen)
  GROUP BY ALL
)
SELECT fetch_id, query_city, target_date, tomorrow_max_c, tomorrow_min_c, tomorrow_outlook,
  coalesce(n, 0) AS readings, observed_max_c, observed_min_c, observed_condition,
  tomorrow_max_c - observed_max_c AS max_error_c, tomorrow_min_c - observed_min_c AS min_error_c,
  tomorrow_outlook = observed_condition AS outlook_hit
FROM (SELECT *, fetched_at::DATE + 1 AS target_date FROM flatten_weather)
LEFT JOIN observed USING (query_city, target_date)
WHERE tomorrow_max_c IS NOT NULL OR tomorrow_min_c IS NOT NULL OR tomorrow_outlook IS NOT NULL
