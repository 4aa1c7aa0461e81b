-- Silver as it stood before the newest landing, against silver over all landings. A copy's place identifies its values.
-- uses: judged_copies
WITH earlier AS (
    SELECT *, CASE WHEN run_id < max(run_id) OVER () THEN place END AS earlier_place FROM judged_copies
), versions AS (
    SELECT DISTINCT
        * EXCLUDE (run_id, earlier_place),
        place = 1 AS is_expected,
        place IS NOT DISTINCT FROM min(earlier_place) OVER (
            PARTITION BY vendorid, pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, total_amount
        ) AS is_stored
    FROM earlier
)
SELECT
    if(reject_reason = '', 'clean_trips', 'quarantine_trips') AS table_name,
    pickup_date,
    count(*) FILTER (is_expected) AS expected_rows,
    count(*) FILTER (is_stored) AS stored_rows,
    count(*) FILTER (NOT is_stored) AS missing_rows,
    count(*) FILTER (NOT is_expected) AS stale_rows
FROM versions
WHERE is_expected OR is_stored
GROUP BY ALL
