-- The landings that delivered each trip: the lineage without its generated id.
-- uses: ranked_copies
SELECT
    vendorid, pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, total_amount,
    run_id,
    count(*) AS copies,
    run_id = min(run_id) OVER (
        PARTITION BY vendorid, pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, total_amount
    ) AS is_first,
    min(place) = 1 AS holds_survivor
FROM ranked_copies
GROUP BY vendorid, pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, total_amount, run_id
