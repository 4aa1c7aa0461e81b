-- The records that the recorded fetches land.
-- uses: page_walk, page_records
SELECT r.* EXCLUDE (response_id, record_offset)
FROM page_walk AS w JOIN page_records AS r ON r.response_id = w.response_id
WHERE NOT w.failed AND w.had + r.record_offset - w.page_offset < w.cap
