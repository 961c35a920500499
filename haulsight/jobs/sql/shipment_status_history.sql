-- uses: typed_clean_rows
WITH daily AS (
  SELECT shipment_id, feed_date, carrier, lower(status) AS status
  FROM typed_clean_rows
  QUALIFY row_number() OVER (PARTITION BY shipment_id, feed_date ORDER BY line_id DESC) = 1
), changes AS (
  SELECT * FROM daily
  WINDOW by_day AS (PARTITION BY shipment_id ORDER BY feed_date)
  QUALIFY row_number() OVER by_day = 1 OR carrier IS DISTINCT FROM lag(carrier) OVER by_day
    OR status IS DISTINCT FROM lag(status) OVER by_day
)
SELECT shipment_id, row_number() OVER by_day AS version_no, carrier, status,
  feed_date AS valid_from, lead(feed_date) OVER by_day AS valid_to
FROM changes
WINDOW by_day AS (PARTITION BY shipment_id ORDER BY feed_date)
