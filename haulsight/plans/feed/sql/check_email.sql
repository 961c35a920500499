-- uses: feed_verdicts
SELECT line_id, carrier_email, email_reason AS reason FROM feed_verdicts
