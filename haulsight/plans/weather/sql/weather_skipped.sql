-- uses: slot_answers
SELECT slot, listed_city AS city, fetch_id, coalesce(rejection_reasons, 'UNKNOWN_CITY') AS reason
FROM slot_answers
WHERE rejection_reasons IS DISTINCT FROM ''
