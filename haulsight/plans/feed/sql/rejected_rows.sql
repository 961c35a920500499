-- uses: tag_rejections
SELECT * FROM tag_rejections WHERE rejection_reasons <> ''
