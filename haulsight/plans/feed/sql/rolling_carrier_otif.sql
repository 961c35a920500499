-- uses: typed_clean_rows
SELECT DISTINCT carrier, feed_date,
  count(*) OVER (PARTITION BY carrier, feed_date) AS shipments,
  count(*) OVER this_week AS shipments_7d,
  avg(on_time::INTEGER) OVER this_week * 100 AS otif_7d_pct,
  avg(on_time::INTEGER) OVER last_week * 100 AS prior_otif_7d_pct
FROM typed_clean_rows
WHERE carrier IS NOT NULL
WINDOW
  this_week AS (PARTITION BY carrier ORDER BY feed_date
    RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW),
  last_week AS (PARTITION BY carrier ORDER BY feed_date
    RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING)
