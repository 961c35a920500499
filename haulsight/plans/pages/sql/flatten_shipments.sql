-- uses: page_records
WITH members AS (
  SELECT *,
    [CASE WHEN json_type(member) = 'VARCHAR' THEN member ->> '$' END
      FOR member IN json_extract(record, ['$.id', '$.reference', '$.status.code',
        '$.status.updated_at', '$.carrier.name', '$.carrier.code', '$.carrier.service_type',
        '$.route.origin.city', '$.route.origin.state', '$.route.destination.city',
        '$.route.destination.state', '$.route.estimated_delivery'])] AS texts,
    [CASE WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN member::DOUBLE END
      FOR member IN json_extract(record, ['$.route.distance_km', '$.charges.base',
        '$.charges.fuel_surcharge', '$.charges.gst', '$.charges.total', '$.delay_days'])] AS numbers
  FROM page_records
)
SELECT fetched_at, page_id, item_no, texts[1] AS shipment_id, texts[2] AS reference,
  texts[3] AS status_code, texts[4] AS status_updated_at, texts[5] AS carrier_name,
  texts[6] AS carrier_code, texts[7] AS service_type, texts[8] AS origin_city,
  texts[9] AS origin_state, texts[10] AS destination_city, texts[11] AS destination_state,
  CASE WHEN numbers[1] = trunc(numbers[1]) THEN try_cast(numbers[1] AS BIGINT) END AS distance_km,
  texts[12] AS estimated_delivery, numbers[2] AS base_charge,
  if(json_exists(record, '$.charges.fuel_surcharge'), numbers[3], 0) AS fuel_surcharge,
  numbers[4] AS gst_charge, numbers[5] AS total_charge,
  CASE WHEN NOT json_exists(record, '$.delay_days') THEN 0
    WHEN numbers[6] = trunc(numbers[6]) THEN try_cast(numbers[6] AS BIGINT) END AS delay_days
FROM members
