-- uses: strip_strings
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(cost_usd, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
      THEN try_cast(cost_usd AS DOUBLE) END AS cost,
    CASE WHEN regexp_full_match(delay_days, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
      THEN try_cast(delay_days AS DOUBLE) END AS delay,
    CASE WHEN regexp_full_match(est_delivery, '\d{4}-\d\d?-\d\d?') AND est_delivery NOT LIKE '0000%'
      THEN try_cast(est_delivery AS DATE) END AS due
  FROM strip_strings
)
SELECT *,
  CASE WHEN shipment_id IS NULL THEN 'MISSING_SHIPMENT_ID' END AS id_reason,
  CASE WHEN regexp_full_match(carrier_email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
    IS NOT TRUE THEN 'INVALID_EMAIL' END AS email_reason,
  CASE WHEN cost_usd IS NOT NULL AND (cost BETWEEN 0 AND 10000) IS NOT TRUE
    THEN 'INVALID_COST' END AS cost_reason,
  CASE WHEN due IS NULL THEN 'INVALID_DELIVERY_DATE'
    WHEN due > DATE '2025-03-31' THEN 'FUTURE_DELIVERY_DATE' END AS date_reason,
  CASE WHEN delay IS NULL OR (abs(delay) >= 2 ** 63 AND try_cast(delay_days AS BIGINT) IS NULL)
    THEN 'INVALID_DELAY'
    WHEN trunc(delay) < 0 THEN 'NEGATIVE_DELAY' END AS delay_reason,
  concat_ws(';', id_reason, email_reason, cost_reason, date_reason, delay_reason)
    AS rejection_reasons
FROM parsed
