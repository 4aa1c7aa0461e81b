-- The zone ids on clean trips that get no usable borough.
-- uses: clean_trips, zone_csv_scan
WITH ends AS (
    SELECT 'pickup' AS trip_end, pulocationid AS zone_id, total_amount, pickup_date FROM clean_trips
    UNION ALL
    SELECT 'dropoff', dolocationid, total_amount, pickup_date FROM clean_trips
)
SELECT
    trip_end,
    ends.zone_id,
    CASE
        WHEN ends.zone_id IS NULL THEN 'null_id'
        WHEN zones.zone_id IS NULL THEN 'not_in_lookup'
        WHEN borough IS NULL THEN 'null_borough'
        WHEN borough = 'Unknown' THEN 'unknown_borough'
    END AS problem,
    count(*) AS trips,
    coalesce(fsum(total_amount), 0) AS amount,
    min(pickup_date) AS first_date,
    max(pickup_date) AS last_date
FROM ends LEFT JOIN zone_csv_scan AS zones ON zones.zone_id = ends.zone_id
WHERE problem IS NOT NULL
GROUP BY ALL
