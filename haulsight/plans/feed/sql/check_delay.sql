-- uses: feed_verdicts
SELECT line_id, delay_days, delay_reason AS reason FROM feed_verdicts
