-- uses: current_page_records
SELECT * EXCLUDE (fetched_at, page_id, item_no), page_id, fetched_at FROM current_page_records
