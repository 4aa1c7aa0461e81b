-- The trips whose copies disagree.
-- uses: judged_copies
SELECT
    vendorid, pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, total_amount,
    count(*) AS copies,
    max(place) AS versions,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [airport_fee]) > 1 THEN 'airport_fee' END,
        CASE WHEN count(DISTINCT [congestion_surcharge]) > 1 THEN 'congestion_surcharge' END,
        CASE WHEN count(DISTINCT [extra]) > 1 THEN 'extra' END,
        CASE WHEN count(DISTINCT [fare_amount]) > 1 THEN 'fare_amount' END,
        CASE WHEN count(DISTINCT [improvement_surcharge]) > 1 THEN 'improvement_surcharge' END,
        CASE WHEN count(DISTINCT [mta_tax]) > 1 THEN 'mta_tax' END,
        CASE WHEN count(DISTINCT [passenger_count]) > 1 THEN 'passenger_count' END,
        CASE WHEN count(DISTINCT [payment_type]) > 1 THEN 'payment_type' END,
        CASE WHEN count(DISTINCT [ratecodeid]) > 1 THEN 'ratecodeid' END,
        CASE WHEN count(DISTINCT [store_and_fwd_flag]) > 1 THEN 'store_and_fwd_flag' END,
        CASE WHEN count(DISTINCT [tip_amount]) > 1 THEN 'tip_amount' END,
        CASE WHEN count(DISTINCT [tolls_amount]) > 1 THEN 'tolls_amount' END
    ) AS differing_fields,
    count(DISTINCT place) FILTER (reject_reason = '') AS clean_versions,
    bool_or(reject_reason = '') AND arg_min(reject_reason, place) <> '' AS clean_copy_lost
FROM judged_copies
GROUP BY ALL
HAVING max(place) > 1
