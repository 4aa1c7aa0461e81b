-- Every typed record with its place in its trip's survivor order; equal copies share a place.
-- uses: typed_trips
SELECT
    *,
    dense_rank() OVER (
        PARTITION BY vendorid, pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, total_amount
        ORDER BY
            passenger_count, ratecodeid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
            improvement_surcharge, congestion_surcharge, airport_fee, store_and_fwd_flag
    ) AS place
FROM typed_trips
