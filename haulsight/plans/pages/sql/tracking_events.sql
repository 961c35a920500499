-- uses: page_records
WITH listed AS (
  SELECT record ->> '$.id' AS shipment_id, fetched_at,
    unnest(json_extract(record, '$.events[*]')) AS event
  FROM page_records
  WHERE json_type(record, '$.id') = 'VARCHAR'
), dated AS (
  SELECT shipment_id, fetched_at, event ->> '$.ts' AS ts, event ->> '$.type' AS event_type,
    CASE WHEN json_type(event, '$.location') = 'VARCHAR' THEN event ->> '$.location' END
      AS location,
    try_cast(ts[:19] AS TIMESTAMP) - to_minutes(coalesce(if(ts[20] = '-', -1, 1)
      * (try_cast(ts[21:22] AS INTEGER) * 60 + try_cast(ts[24:25] AS INTEGER)), 0)) AS event_time
  FROM listed
  WHERE json_type(event, '$.type') = 'VARCHAR' AND regexp_full_match(ts,
    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
)
SELECT shipment_id,
  row_number() OVER (
    PARTITION BY shipment_id ORDER BY event_time, event_type, location NULLS FIRST) AS step_no,
  event_time, event_type, location, min(fetched_at) AS first_seen_at
FROM dated
WHERE event_time IS NOT NULL
GROUP BY shipment_id, event_time, event_type, location
