-- The raw records picked up in February 2023.
-- uses: records, read_texts
SELECT
    run_id, vendorid, passenger_count, ratecodeid, pulocationid, dolocationid, payment_type, trip_distance,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
    airport_fee, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag
FROM records JOIN read_texts ON text = tpep_pickup_datetime
WHERE as_time >= TIMESTAMP '2023-02-01' AND as_time < TIMESTAMP '2023-03-01'
