-- One row per record of every usable response.
-- uses: parsed_pages
WITH elements AS (
    SELECT response_id, fetch_id, page_offset, unnest(objects) AS record, generate_subscripts(objects, 1) AS place
    FROM parsed_pages
)
SELECT
    response_id,
    fetch_id,
    page_offset + place - 1 AS record_offset,
    record ->> 'vendorid' AS vendorid,
    record ->> 'passenger_count' AS passenger_count,
    record ->> 'ratecodeid' AS ratecodeid,
    record ->> 'pulocationid' AS pulocationid,
    record ->> 'dolocationid' AS dolocationid,
    record ->> 'payment_type' AS payment_type,
    record ->> 'trip_distance' AS trip_distance,
    record ->> 'fare_amount' AS fare_amount,
    record ->> 'extra' AS extra,
    record ->> 'mta_tax' AS mta_tax,
    record ->> 'tip_amount' AS tip_amount,
    record ->> 'tolls_amount' AS tolls_amount,
    record ->> 'improvement_surcharge' AS improvement_surcharge,
    record ->> 'total_amount' AS total_amount,
    record ->> 'congestion_surcharge' AS congestion_surcharge,
    record ->> 'airport_fee' AS airport_fee,
    record ->> 'tpep_pickup_datetime' AS tpep_pickup_datetime,
    record ->> 'tpep_dropoff_datetime' AS tpep_dropoff_datetime,
    record ->> 'store_and_fwd_flag' AS store_and_fwd_flag
FROM elements
