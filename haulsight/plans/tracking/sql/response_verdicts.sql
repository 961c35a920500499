WITH documents AS (
  SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM tracking_attempts
), members AS (
  SELECT *,
    CASE WHEN json_type(doc, '$.retry_after') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      THEN (doc ->> '$.retry_after')::DOUBLE END AS asked,
    CASE WHEN json_type(doc, '$.error') = 'VARCHAR' THEN doc ->> '$.error' END AS error,
    try_cast(regexp_extract(doc ->> '$.delay_days',
      '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS delay
  FROM documents
)
SELECT *,
  CASE
    WHEN status_code NOT IN (200, 401, 403, 429) AND status_code < 500 THEN 'unexpected'
    WHEN status_code = 200 AND doc IS NOT NULL THEN 'ok'
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
    WHEN status_code = 429 THEN 'rate_limited'
    WHEN status_code >= 500 THEN 'server_error'
    ELSE 'auth_error'
  END AS response_class,
  response_class IN ('rate_limited', 'server_error') AS retriable,
  CASE WHEN response_class = 'rate_limited'
    THEN if(asked >= 0 AND asked = trunc(asked), asked, 60)::BIGINT END AS retry_after,
  CASE response_class WHEN 'rate_limited' THEN retry_after
    WHEN 'server_error' THEN pow(2, attempt) END AS wait_due,
  'HTTP ' || status_code || ': ' || CASE response_class
    WHEN 'rate_limited' THEN 'Rate limited, retry after ' || retry_after || 's'
    WHEN 'unexpected' THEN 'Unexpected status: ' || status_code
    WHEN 'auth_error' THEN coalesce(error, 'Auth failed')
    WHEN 'server_error' THEN coalesce(error, 'Server error') END AS message,
  CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'MALFORMED_PAYLOAD' ELSE concat_ws(';',
    CASE WHEN json_type(doc, '$.shipment_id') IS DISTINCT FROM 'VARCHAR'
      OR length(doc ->> '$.shipment_id') < 3 THEN 'INVALID_SHIPMENT_ID' END,
    CASE WHEN json_type(doc, '$.carrier') IS DISTINCT FROM 'VARCHAR' THEN 'INVALID_CARRIER' END,
    CASE WHEN json_type(doc, '$.status') IS DISTINCT FROM 'VARCHAR' THEN 'INVALID_STATUS' END,
    CASE WHEN (delay >= 0 AND delay = trunc(delay)) IS NOT TRUE THEN 'INVALID_DELAY' END
  ) END AS rejection_reasons
FROM members
