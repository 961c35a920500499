-- uses: vendor_verdicts
SELECT * FROM vendor_verdicts WHERE logged_at <= polled_at + INTERVAL 1 HOUR
