WITH documents AS (
  SELECT page_id, CASE WHEN json_valid(payload) THEN payload END AS doc FROM carrier_pages
), described AS (
  SELECT doc ->> '$.meta.request_id' AS export_id,
    try_cast(doc ->> '$.meta.page' AS DOUBLE) AS page_no,
    try_cast(doc ->> '$.meta.total_records' AS DOUBLE) AS announced,
    coalesce(json_array_length(doc, '$.shipments'), 0) AS records
  FROM documents
  WHERE json_type(doc, '$.meta.request_id') = 'VARCHAR'
    AND json_type(doc, '$.meta.page') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(doc, '$.meta.total_records') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND page_no >= 1 AND page_no = trunc(page_no) AND announced = trunc(announced)
  QUALIFY row_number() OVER (PARTITION BY export_id, page_no ORDER BY page_id DESC) = 1
)
SELECT export_id, count(*) AS pages_received, max(page_no)::BIGINT - count(*) AS missing_pages,
  max(announced)::BIGINT AS expected_records, sum(records)::BIGINT AS received_records,
  missing_pages = 0 AND expected_records = received_records AS complete
FROM described
GROUP BY export_id
