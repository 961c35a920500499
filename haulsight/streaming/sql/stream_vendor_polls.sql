-- uses: timely_answers
SELECT poll_id, requested_id, count(*) AS calls, count(*) FILTER (verdict = 'usable') AS usable,
  coalesce(string_agg(source_vendor || '=' || normalised_status, ';' ORDER BY source_vendor), '')
    AS statuses,
  count(payload) = 0 AS unreachable
FROM timely_answers
GROUP BY poll_id, requested_id
