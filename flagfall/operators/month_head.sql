-- The first 200,000 records of each month.
-- uses: ranked_copies
SELECT
    date_trunc('month', pickup_ts)::DATE AS month_start,
    row_number() OVER (
        PARTITION BY date_trunc('month', pickup_ts)
        ORDER BY pickup_ts, vendorid, dropoff_ts, pulocationid, dolocationid, trip_distance, total_amount, place
    ) AS month_rank,
    * EXCLUDE (run_id, place)
FROM ranked_copies
WHERE pickup_ts IS NOT NULL
QUALIFY month_rank <= 200000
