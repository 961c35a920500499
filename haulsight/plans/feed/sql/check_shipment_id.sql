-- uses: feed_verdicts
SELECT line_id, shipment_id, id_reason AS reason FROM feed_verdicts
