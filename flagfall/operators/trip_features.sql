-- Each trip's key and derived columns.
-- uses: judged_trips
SELECT
    vendorid, pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, total_amount,
    duration_min, avg_mph, pickup_hour, day_of_week, distance_band, tip_pct, is_airport_trip, pickup_date
FROM judged_trips
