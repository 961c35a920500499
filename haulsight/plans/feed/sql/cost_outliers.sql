-- uses: typed_clean_rows
WITH medians AS (
  SELECT carrier, origin, destination, count(*) AS group_rows,
    list(cost_usd ORDER BY cost_usd)[(count(*) + 1) // 2] AS median_cost
  FROM typed_clean_rows
  WHERE cost_usd IS NOT NULL
  GROUP BY carrier, origin, destination
)
SELECT line_id, shipment_id, carrier, origin, destination, cost_usd, median_cost, group_rows
FROM typed_clean_rows JOIN medians USING (carrier, origin, destination)
WHERE group_rows >= 5 AND cost_usd > 4 * median_cost
