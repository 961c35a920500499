-- uses: response_verdicts
SELECT request_id, attempt, rejection_reasons FROM response_verdicts WHERE status_code = 200
