-- The pages that each fetch reads, one after the other, with how many records it has before each.
-- uses: parsed_pages
WITH RECURSIVE latest AS (
    SELECT fetch_id, page_offset, response_id, len(objects) AS size
    FROM parsed_pages
    QUALIFY response_id = max(response_id) OVER (PARTITION BY fetch_id, page_offset)
), walk AS (
    SELECT fetch_id, min(max_rows) AS cap, 0::BIGINT AS page_offset, 0::BIGINT AS had
    FROM feed_pages
    GROUP BY fetch_id
    HAVING min(max_rows) > 0
    UNION ALL
    SELECT fetch_id, cap, page_offset + 25, had + size
    FROM walk JOIN latest USING (fetch_id, page_offset)
    WHERE size >= 25 AND had + size < cap
)
SELECT *, bool_or(response_id IS NOT NULL AND size IS NULL) OVER (PARTITION BY fetch_id) AS failed
FROM walk LEFT JOIN latest USING (fetch_id, page_offset)
