-- The trips whose total is not the sum of their charges.
-- uses: dedupe_trips
WITH listed AS (
    SELECT
        vendorid, pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, total_amount,
        [
            total_amount, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
            congestion_surcharge, airport_fee
        ] AS amounts
    FROM dedupe_trips
), in_cents AS (
    SELECT *, [(round(amount::VARCHAR::DECIMAL(38, 20), 2) * 100)::BIGINT FOR amount IN amounts] AS cents
    FROM listed
    WHERE list_max([abs(amount) FOR amount IN amounts]) <= 1e12
)
SELECT
    * EXCLUDE (amounts, cents),
    coalesce(list_sum(cents[2:]), 0)::BIGINT AS charges_cents,
    cents[1] - charges_cents AS gap_cents,
    (8 - list_count(cents[2:]))::INT AS null_charges
FROM in_cents
WHERE gap_cents <> 0
