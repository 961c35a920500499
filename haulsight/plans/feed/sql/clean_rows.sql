-- uses: tag_rejections
SELECT * EXCLUDE (rejection_reasons) FROM tag_rejections WHERE rejection_reasons = ''
