SELECT DISTINCT * FROM tracking_attempts WHERE logged_at <= sent_at + INTERVAL 1 HOUR
