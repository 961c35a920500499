-- uses: slot_answers
SELECT slot, query_city, fetch_id, city, region, temp_c, condition, humidity_pct, wind_kph, pm2_5,
  tomorrow_max_c, tomorrow_min_c, tomorrow_outlook
FROM slot_answers
WHERE rejection_reasons = ''
