-- Each trip's key and the rules that it breaks.
-- uses: judged_trips
SELECT vendorid, pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, total_amount, reject_reason
FROM judged_trips
