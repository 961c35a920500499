-- uses: clean_rows
WITH sorted AS (
  SELECT carrier, try_cast(cost_usd AS DOUBLE) AS cost,
    CASE
      WHEN row_number() OVER (PARTITION BY shipment_id ORDER BY feed_date DESC, line_id DESC) = 1
        THEN 'current'
      WHEN line_id < max(line_id) OVER (PARTITION BY feed_date, shipment_id, carrier, status,
        carrier_email, origin, destination, est_delivery, delay_days, cost_usd) THEN 'resent'
      ELSE 'superseded'
    END AS kind
  FROM clean_rows
)
SELECT carrier,
  count(*) FILTER (kind = 'current') AS current_rows,
  count(*) FILTER (kind = 'resent') AS resent_rows,
  count(*) FILTER (kind = 'superseded') AS superseded_rows,
  coalesce(sum(cost) FILTER (kind = 'current'), 0) AS current_revenue,
  coalesce(sum(cost) FILTER (kind <> 'current'), 0) AS excess_revenue
FROM sorted
WHERE carrier IS NOT NULL
GROUP BY carrier
