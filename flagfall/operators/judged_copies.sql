-- Every typed record, judged on its own. Rounding goes through text to work on a double's shortest decimal form.
-- uses: ranked_copies
WITH timed AS (
    SELECT
        *,
        round(
            ((floor(epoch_us(dropoff_ts) / 1e6) - floor(epoch_us(pickup_ts) / 1e6)) / 60)::VARCHAR::DECIMAL(38, 20), 2
        )::DOUBLE AS duration_min
    FROM ranked_copies
), derived AS (
    SELECT
        *,
        CASE WHEN duration_min > 0
            THEN round((trip_distance / (duration_min / 60))::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE END AS avg_mph,
        hour(pickup_ts)::INT AS pickup_hour,
        strftime(pickup_ts, '%a') AS day_of_week,
        CASE
            WHEN trip_distance >= 10 THEN '10+ mi'
            WHEN trip_distance >= 3 THEN '3-10 mi'
            WHEN trip_distance >= 1 THEN '1-3 mi'
            WHEN trip_distance < 1 THEN '0-1 mi'
            ELSE 'unknown'
        END AS distance_band,
        CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount END AS tip_pct,
        (ratecodeid IN (2, 3) OR airport_fee > 0) IS TRUE AS is_airport_trip
    FROM timed
)
SELECT
    *,
    concat_ws(
        ',',
        CASE WHEN pickup_ts IS NULL OR dropoff_ts IS NULL THEN 'null_timestamp' END,
        CASE WHEN dropoff_ts < pickup_ts THEN 'dropoff_before_pickup' END,
        CASE WHEN duration_min > 360 THEN 'trip_too_long' END,
        CASE WHEN least(fare_amount, total_amount) < 0 THEN 'negative_amount' END,
        CASE WHEN trip_distance = 0 AND fare_amount > 0 THEN 'zero_distance_with_fare' END,
        CASE WHEN avg_mph > 80 THEN 'impossible_speed' END,
        CASE WHEN (passenger_count BETWEEN 1 AND 6) IS NOT TRUE THEN 'bad_passenger_count' END,
        CASE WHEN pulocationid IS NULL THEN 'missing_pickup_zone' END
    ) AS reject_reason,
    pickup_ts::DATE AS pickup_date
FROM derived
