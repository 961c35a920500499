-- uses: vendor_verdicts
SELECT poll_id, source_vendor, requested_id, shipment_id, normalised_status, payload AS raw
FROM vendor_verdicts
WHERE verdict = 'usable'
