-- uses: tag_rejections
SELECT line_id, if(rejection_reasons = '', 'clean', 'rejected') AS sink, shipment_id, carrier,
  rejection_reasons
FROM tag_rejections
