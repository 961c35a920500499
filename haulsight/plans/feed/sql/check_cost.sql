-- uses: feed_verdicts
SELECT line_id, cost_usd, cost_reason AS reason FROM feed_verdicts
