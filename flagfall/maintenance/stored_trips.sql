-- Both silver tables as one.
-- uses: clean_trips, quarantine_trips
SELECT
    if(reject_reason = '', 'clean_trips', 'quarantine_trips') AS table_name,
    vendorid, passenger_count, ratecodeid, pulocationid, dolocationid, payment_type, trip_distance, fare_amount,
    extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
    pickup_ts, dropoff_ts, store_and_fwd_flag, pickup_date, reject_reason, pu_borough, pu_zone, do_borough, do_zone
FROM (FROM clean_trips UNION ALL BY NAME FROM quarantine_trips)
