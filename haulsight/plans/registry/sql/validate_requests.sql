-- uses: request_decisions
SELECT request_id, carrier, rejection_reasons FROM request_decisions
