-- uses: journey_ends
WITH spans AS (
  SELECT picked_up_at::DATE AS first_day, delivered_at::DATE AS last_day
  FROM journey_ends
  WHERE picked_up_at IS NOT NULL AND (transit_hours < 0) IS NOT TRUE
), calendar AS (
  SELECT DATE '2025-01-01' + unnest(range(90))::INTEGER AS report_date
)
SELECT report_date, count(*) FILTER (first_day = report_date) AS picked_up,
  count(*) FILTER (last_day = report_date) AS delivered,
  count(first_day) FILTER ((last_day <= report_date) IS NOT TRUE) AS in_flight
FROM calendar LEFT JOIN spans ON first_day <= report_date
GROUP BY report_date
