WITH listed AS (
  SELECT page_id, fetched_at,
    CASE WHEN json_valid(payload) THEN json_extract(payload, '$.shipments[*]') END AS items
  FROM (SELECT DISTINCT * FROM carrier_pages)
), items AS (
  SELECT page_id, fetched_at, generate_subscripts(items, 1) - 1 AS item_no, unnest(items) AS record
  FROM listed
)
SELECT * FROM items WHERE json_type(record) = 'OBJECT'
