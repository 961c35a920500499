-- uses: response_verdicts
SELECT request_id, attempt, status_code, response_class, retriable, retry_after, message
FROM response_verdicts
