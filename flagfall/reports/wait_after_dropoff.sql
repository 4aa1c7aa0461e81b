-- The time from each dropoff to its zone's next pickup.
-- uses: clean_trips
WITH pickups AS (
    SELECT pulocationid AS zone_id, pickup_ts AS next_ts, max(total_amount) AS next_total FROM clean_trips GROUP BY ALL
), waits AS (
    SELECT dolocationid, dropoff_ts, next_total, epoch_us(next_ts) - epoch_us(dropoff_ts) AS micros
    FROM clean_trips ASOF LEFT JOIN pickups ON zone_id = dolocationid AND next_ts > dropoff_ts
    WHERE dolocationid IS NOT NULL
)
SELECT
    dolocationid,
    hour(dropoff_ts)::INT AS dropoff_hour,
    count(*) AS dropoffs,
    count(*) FILTER (micros <= 3600000000) AS matched,
    avg(micros / 6e7) FILTER (micros <= 3600000000) AS mean_wait_min,
    avg(next_total) FILTER (micros <= 3600000000) AS mean_next_total
FROM waits
GROUP BY ALL
