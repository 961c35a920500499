-- uses: slot_answers
SELECT count(*) AS requested, count(*) FILTER (rejection_reasons = '') AS succeeded,
  count(*) FILTER (rejection_reasons <> '') AS invalid_answers,
  count(*) FILTER (fetch_id IS NULL) AS unknown_cities
FROM slot_answers
