-- uses: feed_verdicts
SELECT line_id, est_delivery, date_reason AS reason FROM feed_verdicts
