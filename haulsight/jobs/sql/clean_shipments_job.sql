-- uses: tag_rejections
SELECT * FROM tag_rejections
