-- uses: tracking_events
WITH stays AS (
  SELECT a.location, date_diff('second', a.event_time, min(d.event_time)) / 3600 AS length
  FROM tracking_events AS a
  LEFT JOIN tracking_events AS d ON d.shipment_id = a.shipment_id AND d.location = a.location
    AND d.event_type = 'IN_TRANSIT' AND d.step_no > a.step_no
  WHERE a.event_type = 'ARRIVED' AND a.location IS NOT NULL
  GROUP BY a.shipment_id, a.step_no, a.location, a.event_time
)
SELECT location, count(length) AS closed_stays, count(*) - count(length) AS open_stays,
  avg(length) AS avg_hours,
  list(length ORDER BY length NULLS LAST)[(9 * count(length) + 9) // 10] AS p90_hours
FROM stays
GROUP BY location
