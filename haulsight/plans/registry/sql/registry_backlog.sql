WITH aged AS (
  SELECT *, date_diff('microsecond', created_at, TIMESTAMP '2025-04-01') / 86400e6 AS age
  FROM shipment_registry LEFT JOIN carriers ON carrier = code
  WHERE created_at < TIMESTAMP '2025-04-01' AND status <> 'delivered'
)
SELECT carrier, status, count(*) AS open_shipments,
  CASE WHEN sla_days IS NOT NULL THEN count(*) FILTER (age > sla_days) END AS overdue,
  avg(age) AS avg_age_days,
  first(shipment_id ORDER BY created_at, shipment_id) AS oldest_shipment_id
FROM aged
GROUP BY carrier, status, sla_days
