-- The outcome and coverage of each fetch. Its records must be fetched_records.
-- uses: parsed_pages, page_walk, typed_trips
WITH fetches AS (
    SELECT
        fetch_id, min(max_rows) AS cap, count(*) AS responses, count(*) FILTER (http_status <> 200) AS error_responses
    FROM feed_pages
    GROUP BY fetch_id
), stops AS (
    SELECT fetch_id, bool_or(failed) AS failed, max(page_offset) AS last_read FROM page_walk GROUP BY fetch_id
), filled AS (
    SELECT fetch_id, max(page_offset) FILTER (len(objects) > 0) AS last_filled
    FROM (FROM parsed_pages QUALIFY response_id = max(response_id) OVER (PARTITION BY fetch_id, page_offset))
    GROUP BY fetch_id
), landed AS (
    SELECT
        run_id AS fetch_id,
        count(*) AS n,
        count(DISTINCT (vendorid, pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, total_amount))
            AS trips,
        max(pickup_ts) AS last_pickup_ts,
        count(DISTINCT pickup_ts::DATE) AS dates
    FROM typed_trips
    GROUP BY run_id
)
SELECT
    fetch_id,
    CASE
        WHEN failed THEN 'failed'
        WHEN coalesce(n, 0) = cap THEN 'capped'
        WHEN last_filled > last_read THEN 'stopped_early'
        ELSE 'complete'
    END AS outcome,
    responses,
    error_responses,
    coalesce(n, 0) AS landed_rows,
    coalesce(n - trips, 0) AS repeated_rows,
    last_pickup_ts,
    coalesce(dates, 0) AS days_covered
FROM fetches LEFT JOIN stops USING (fetch_id) LEFT JOIN filled USING (fetch_id) LEFT JOIN landed USING (fetch_id)
