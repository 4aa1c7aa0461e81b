-- Each trip as its latest landing has it.
-- uses: ranked_copies
SELECT * EXCLUDE (run_id, place), min(run_id) OVER trip AS first_run_id, run_id AS last_run_id
FROM ranked_copies
WINDOW trip AS (PARTITION BY vendorid, pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, total_amount)
QUALIFY row_number() OVER (trip ORDER BY run_id DESC, place) = 1
