-- uses: tag_rejections
SELECT coalesce(feed_date::VARCHAR, 'all') AS period, count(*) AS total_count,
  count(*) FILTER (rejection_reasons = '') AS clean_count,
  count(*) FILTER (rejection_reasons <> '') AS rejected_count
FROM tag_rejections
GROUP BY ROLLUP (feed_date)
