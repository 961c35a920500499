-- uses: vendor_verdicts
SELECT poll_id, requested_id, verdict, shipment_id, normalised_status
FROM vendor_verdicts
WHERE source_vendor = 'vendor_a'
