-- uses: vendor_verdicts
WITH RECURSIVE objects AS (
  SELECT poll_id, source_vendor, polled_at, doc::JSON AS member,
    count(*) OVER (PARTITION BY source_vendor) AS total
  FROM vendor_verdicts
  WHERE json_type(doc) = 'OBJECT'
), visited AS (
  SELECT *, NULL::VARCHAR AS path FROM objects
  UNION ALL
  SELECT poll_id, source_vendor, polled_at,
    json_extract(member, '/' || replace(replace(name, '~', '~0'), '/', '~1')), total,
    concat_ws('.', path, name)
  FROM (SELECT *, unnest(json_keys(member)) AS name FROM visited)
)
SELECT source_vendor, path,
  CASE WHEN json_type(member) = 'VARCHAR' THEN 'string'
    WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
    ELSE lower(json_type(member)) END AS json_type,
  count(DISTINCT poll_id) AS answers, count(DISTINCT poll_id) / max(total) AS share,
  min(polled_at) AS first_seen, max(polled_at) AS last_seen
FROM visited
WHERE path IS NOT NULL
GROUP BY ALL
