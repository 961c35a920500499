-- uses: current_page_records
WITH fitted AS (
  SELECT carrier_code, service_type, distance_km, base_charge,
    regr_intercept(base_charge, distance_km) OVER service AS flat_fee,
    regr_slope(base_charge, distance_km) OVER service AS rate_per_km
  FROM current_page_records
  WHERE carrier_code IS NOT NULL AND service_type IS NOT NULL
    AND distance_km IS NOT NULL AND base_charge IS NOT NULL
  WINDOW service AS (PARTITION BY carrier_code, service_type)
), missed AS (
  SELECT *, base_charge - flat_fee - rate_per_km * distance_km AS residual FROM fitted
)
SELECT carrier_code, service_type, count(*) AS shipments, min(flat_fee) AS flat_fee,
  min(rate_per_km) AS rate_per_km, sqrt(avg(residual * residual)) AS rmse
FROM missed
GROUP BY carrier_code, service_type
HAVING count(*) >= 5 AND count(DISTINCT distance_km) >= 2
