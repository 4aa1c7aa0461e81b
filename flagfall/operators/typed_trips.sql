-- Every record with its values typed.
-- uses: records, read_texts
SELECT
    run_id,
    (SELECT as_int FROM read_texts WHERE text = r.vendorid) AS vendorid,
    (SELECT as_int FROM read_texts WHERE text = r.passenger_count) AS passenger_count,
    (SELECT as_int FROM read_texts WHERE text = r.ratecodeid) AS ratecodeid,
    (SELECT as_int FROM read_texts WHERE text = r.pulocationid) AS pulocationid,
    (SELECT as_int FROM read_texts WHERE text = r.dolocationid) AS dolocationid,
    (SELECT as_int FROM read_texts WHERE text = r.payment_type) AS payment_type,
    (SELECT as_double FROM read_texts WHERE text = r.trip_distance) AS trip_distance,
    (SELECT as_double FROM read_texts WHERE text = r.fare_amount) AS fare_amount,
    (SELECT as_double FROM read_texts WHERE text = r.extra) AS extra,
    (SELECT as_double FROM read_texts WHERE text = r.mta_tax) AS mta_tax,
    (SELECT as_double FROM read_texts WHERE text = r.tip_amount) AS tip_amount,
    (SELECT as_double FROM read_texts WHERE text = r.tolls_amount) AS tolls_amount,
    (SELECT as_double FROM read_texts WHERE text = r.improvement_surcharge) AS improvement_surcharge,
    (SELECT as_double FROM read_texts WHERE text = r.total_amount) AS total_amount,
    (SELECT as_double FROM read_texts WHERE text = r.congestion_surcharge) AS congestion_surcharge,
    (SELECT as_double FROM read_texts WHERE text = r.airport_fee) AS airport_fee,
    (SELECT as_time FROM read_texts WHERE text = r.tpep_pickup_datetime) AS pickup_ts,
    (SELECT as_time FROM read_texts WHERE text = r.tpep_dropoff_datetime) AS dropoff_ts,
    store_and_fwd_flag
FROM records AS r
