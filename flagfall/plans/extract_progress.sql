-- Each page with records that a fetch reads, and the fetch's running total.
-- uses: page_walk
SELECT fetch_id, page_offset, size AS page_rows, had + size AS total_rows, had + size >= cap AS cap_reached
FROM page_walk
WHERE size > 0
