-- uses: weather_verdicts
SELECT fetch_id, query_city, rejection_reasons FROM weather_verdicts
