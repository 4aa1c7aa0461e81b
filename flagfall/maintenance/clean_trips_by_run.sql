-- The clean trips as they stood after each landing, to stand in for earning_trips.
-- uses: judged_copies, zone_csv_scan
WITH survivors AS (
    SELECT runs.run_id, copies.* EXCLUDE (run_id)
    FROM (SELECT DISTINCT run_id FROM judged_copies) AS runs
    JOIN judged_copies AS copies ON copies.run_id <= runs.run_id
    QUALIFY row_number() OVER (
        PARTITION BY
            runs.run_id, vendorid, pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, total_amount
        ORDER BY place
    ) = 1
)
SELECT survivors.*, borough AS pu_borough, zone AS pu_zone
FROM survivors LEFT JOIN zone_csv_scan ON zone_id = pulocationid
WHERE reject_reason = ''
