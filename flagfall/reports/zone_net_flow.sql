-- Dropoffs minus pickups per zone and clock hour.
-- uses: clean_trips
WITH ends AS (
    SELECT pulocationid AS zone_id, pickup_ts AS instant, -1 AS flow FROM clean_trips WHERE dolocationid IS NOT NULL
    UNION ALL
    SELECT dolocationid, dropoff_ts, 1 FROM clean_trips WHERE dolocationid IS NOT NULL
), hourly AS (
    SELECT
        zone_id,
        date_trunc('hour', instant) AS hour_start,
        count(*) FILTER (flow < 0) AS pickups,
        count(*) FILTER (flow > 0) AS dropoffs,
        sum(flow)::BIGINT AS net_inflow
    FROM ends
    GROUP BY ALL
)
SELECT *, sum(net_inflow) OVER (PARTITION BY zone_id, hour_start::DATE ORDER BY hour_start)::BIGINT AS day_balance
FROM hourly
