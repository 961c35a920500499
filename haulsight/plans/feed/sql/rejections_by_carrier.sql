-- uses: tag_rejections
WITH listed AS (
  SELECT carrier, feed_date, count(*) OVER (PARTITION BY carrier) AS carrier_rows,
    unnest(string_split(rejection_reasons, ';')) AS reason
  FROM tag_rejections
)
SELECT carrier, reason, count(*) AS rejected_rows, carrier_rows,
  count(*) / carrier_rows * 100 AS rejected_pct,
  min(feed_date) AS first_date, max(feed_date) AS last_date
FROM listed
WHERE reason <> ''
GROUP BY carrier, reason, carrier_rows
