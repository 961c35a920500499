-- uses: retry_outcomes, response_verdicts
SELECT o.request_id,
  CASE WHEN outcome <> 'success' THEN outcome
    WHEN rejection_reasons = '' AND try_cast(delay AS BIGINT) IS NOT NULL THEN 'accepted'
    ELSE 'schema_breach' END AS result,
  CASE WHEN result = 'accepted' THEN doc ->> '$.shipment_id' END AS shipment_id,
  CASE WHEN result = 'accepted' THEN doc ->> '$.carrier' END AS carrier,
  CASE WHEN result = 'accepted' THEN doc ->> '$.status' END AS status,
  CASE WHEN result = 'accepted' THEN try_cast(delay AS BIGINT) END AS delay_days,
  CASE WHEN result IN ('failed', 'exhausted') THEN r.message END AS message
FROM retry_outcomes AS o
LEFT JOIN response_verdicts AS r ON r.request_id = o.request_id AND r.attempt = o.attempts
