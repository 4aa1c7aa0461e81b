-- Trips and takings per pickup zone and quarter of an hour.
-- uses: dedupe_trips
SELECT
    pulocationid,
    time_bucket(INTERVAL 15 MINUTE, pickup_ts) AS window_start,
    count(*) AS trips,
    coalesce(sum(total_amount::DECIMAL(30, 6)), 0)::DOUBLE AS amount
FROM dedupe_trips
WHERE pickup_ts IS NOT NULL AND pulocationid IS NOT NULL
GROUP BY ALL
