-- uses: flatten_shipments
WITH sent AS (
  SELECT DISTINCT page_id, payload, if(json_valid(payload), payload, NULL) AS doc FROM carrier_pages
), written AS (
  SELECT page_id, count(*) AS n, sum(total_charge) AS charged FROM flatten_shipments GROUP BY ALL
)
SELECT page_id,
  CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unparsable'
    WHEN n IS NULL THEN 'no_shipments' ELSE 'flattened' END AS verdict,
  coalesce(n, 0) AS records,
  coalesce(json_array_length(doc, '$.shipments'), 0)::BIGINT - records AS skipped_items,
  coalesce(charged, 0) AS total_charge,
  if(verdict = 'unparsable', payload, NULL) AS quarantined_text
FROM sent LEFT JOIN written USING (page_id)
