-- uses: vendor_verdicts, journey_ends
WITH judged AS (
  SELECT source_vendor, normalised_status = 'delivered' AS says_delivered,
    date_diff('microsecond', delivered_at, polled_at) / 3600e6 AS behind
  FROM vendor_verdicts AS v JOIN journey_ends AS j ON v.requested_id = j.shipment_id
  WHERE delivered_at IS NOT NULL AND normalised_status IN ('in_transit', 'delayed', 'delivered')
)
SELECT source_vendor, count(*) AS answers,
  count(*) FILTER (says_delivered AND behind < 0) AS premature,
  count(*) FILTER (NOT says_delivered AND behind >= 0) AS stale,
  avg(behind) FILTER (NOT says_delivered AND behind >= 0) AS avg_stale_hours
FROM judged
GROUP BY source_vendor
