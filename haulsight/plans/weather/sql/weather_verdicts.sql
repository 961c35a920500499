WITH documents AS (
  SELECT DISTINCT fetch_id, query_city, fetched_at,
    CASE WHEN json_valid(payload) THEN payload END AS doc
  FROM weather_payloads
), members AS (
  SELECT *, doc -> '$.forecast.forecastday[0].day' AS tomorrow,
    doc -> '$.location.name' AS city, doc -> '$.location.region' AS region,
    doc -> '$.current.condition.text' AS sky, tomorrow -> '$.condition.text' AS outlook,
    [doc -> '$.current.temp_c', doc -> '$.current.humidity', doc -> '$.current.wind_kph',
      doc -> '$.current.air_quality.pm2_5', tomorrow -> '$.maxtemp_c', tomorrow -> '$.mintemp_c']
      AS sent
  FROM documents
), numbers AS (
  SELECT *, [try_cast(regexp_extract(member ->> '$',
    '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) FOR member IN sent] AS number
  FROM members
)
SELECT fetch_id, query_city, fetched_at,
  coalesce(numbers.city ->> '$', 'Unknown') AS city, numbers.region ->> '$' AS region,
  coalesce(number[1], 0) AS temp_c, coalesce(sky ->> '$', 'Unknown') AS condition,
  try_cast(coalesce(number[2], 0) AS BIGINT) AS humidity_pct, coalesce(number[3], 0) AS wind_kph,
  number[4] AS pm2_5, number[5] AS tomorrow_max_c, number[6] AS tomorrow_min_c,
  outlook ->> '$' AS tomorrow_outlook,
  CASE
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT'
      OR json_type(doc, '$.location') <> 'OBJECT'
      OR json_type(doc, '$.current') <> 'OBJECT'
      OR json_type(doc, '$.current.condition') <> 'OBJECT'
      OR json_type(doc, '$.current.air_quality') NOT IN ('OBJECT', 'NULL')
      OR json_type(doc, '$.forecast') <> 'OBJECT'
      OR json_type(doc, '$.forecast.forecastday') NOT IN ('ARRAY', 'NULL')
      OR json_type(doc, '$.forecast.forecastday[0]') <> 'OBJECT'
      OR json_type(tomorrow) <> 'OBJECT'
      OR json_type(tomorrow, '$.condition') <> 'OBJECT'
      THEN 'MALFORMED_PAYLOAD'
    ELSE concat_ws(';',
      CASE WHEN json_type(numbers.city) <> 'VARCHAR' THEN 'INVALID_CITY' END,
      CASE WHEN sent[1] IS NOT NULL AND (number[1] BETWEEN -90 AND 60) IS NOT TRUE
        THEN 'INVALID_TEMP' END,
      CASE WHEN json_type(sky) <> 'VARCHAR' THEN 'INVALID_CONDITION' END,
      CASE WHEN sent[2] IS NOT NULL
        AND (number[2] BETWEEN 0 AND 100 AND number[2] = trunc(number[2])) IS NOT TRUE
        THEN 'INVALID_HUMIDITY' END,
      CASE WHEN sent[3] IS NOT NULL AND (number[3] >= 0) IS NOT TRUE THEN 'INVALID_WIND' END,
      CASE WHEN json_type(numbers.region) NOT IN ('VARCHAR', 'NULL')
        OR json_type(outlook) NOT IN ('VARCHAR', 'NULL')
        OR (json_type(sent[4]) <> 'NULL' AND number[4] IS NULL)
        OR (json_type(sent[5]) <> 'NULL' AND number[5] IS NULL)
        OR (json_type(sent[6]) <> 'NULL' AND number[6] IS NULL)
        THEN 'INVALID_OPTIONAL' END)
  END AS rejection_reasons
FROM numbers
