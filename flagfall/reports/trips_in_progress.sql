-- Occupied cabs per borough and clock hour. A peak can only begin when a trip or the hour does.
-- uses: clean_trips
WITH pieces AS (
    SELECT
        pu_borough,
        hour_start,
        greatest(pickup_ts, hour_start) AS enters,
        least(dropoff_ts, hour_start + INTERVAL 1 HOUR) AS leaves
    FROM (
        SELECT *, unnest(generate_series(date_trunc('hour', pickup_ts), dropoff_ts, INTERVAL 1 HOUR)) AS hour_start
        FROM clean_trips
    )
    WHERE enters < leaves
), counted AS (
    SELECT
        *,
        (
            SELECT count(*)
            FROM pieces AS other
            WHERE other.hour_start = piece.hour_start AND other.pu_borough IS NOT DISTINCT FROM piece.pu_borough
                AND other.enters <= piece.enters AND piece.enters < other.leaves
        ) AS under_way
    FROM pieces AS piece
)
SELECT
    pu_borough,
    hour_start,
    count(*) AS trips,
    sum(epoch_us(leaves) - epoch_us(enters)) / 6e7 AS occupied_minutes,
    max(under_way) AS peak_trips,
    first(enters ORDER BY under_way DESC, enters) AS peak_at
FROM counted
GROUP BY ALL
