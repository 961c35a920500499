-- uses: weather_verdicts
SELECT * EXCLUDE (rejection_reasons) FROM weather_verdicts WHERE rejection_reasons = ''
