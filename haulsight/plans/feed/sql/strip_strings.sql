WITH stripped AS (
  SELECT line_id, feed_date,
    regexp_replace(COLUMNS(* EXCLUDE (line_id, feed_date)),
      '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')
  FROM raw_shipments
)
SELECT line_id, feed_date,
  nullif(regexp_replace(COLUMNS(* EXCLUDE (line_id, feed_date)),
    '^(NA|N/A|NULL|null|NaN|nan)$', ''), '')
FROM stripped
