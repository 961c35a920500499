-- uses: current_page_records, tracking_events
WITH trips AS (
  SELECT carrier_code, service_type, bool_or(event_type = 'DELIVERED') AS done,
    date_diff('second', min(event_time) FILTER (event_type = 'PICKUP'),
      coalesce(min(event_time) FILTER (event_type = 'DELIVERED'), TIMESTAMP '2025-04-01')) AS lasted
  FROM tracking_events JOIN current_page_records USING (shipment_id)
  WHERE event_time <= TIMESTAMP '2025-04-01'
  GROUP BY shipment_id, carrier_code, service_type
), steps AS (
  SELECT carrier_code, service_type, lasted, count(*) FILTER (done) AS ended,
    count(*) FILTER (NOT done) AS censored,
    sum(count(*)) OVER (PARTITION BY carrier_code, service_type ORDER BY lasted DESC) AS at_risk
  FROM trips WHERE lasted >= 0
  GROUP BY carrier_code, service_type, lasted
), curves AS (
  SELECT *, product(1 - ended / at_risk)
    OVER (PARTITION BY carrier_code, service_type ORDER BY lasted) AS surviving
  FROM steps
)
SELECT carrier_code, service_type, ceil(lasted / 86400)::BIGINT AS transit_day,
  sum(ended)::BIGINT AS delivered, sum(censored)::BIGINT AS still_open,
  1 - min(surviving) AS delivered_share
FROM curves GROUP BY ALL
