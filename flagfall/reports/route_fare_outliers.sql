-- The trips whose fare is far outside their route's quartiles.
-- uses: clean_trips
WITH quartiles AS (
    SELECT
        pulocationid,
        dolocationid,
        count(*) AS route_trips,
        list(fare_amount ORDER BY fare_amount)[(count(*) + 3) // 4] AS q1_fare,
        list(fare_amount ORDER BY fare_amount)[(3 * count(*) + 3) // 4] AS q3_fare
    FROM clean_trips
    WHERE fare_amount IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 10
), exact AS (
    SELECT *, fare_amount::DECIMAL(30, 6) AS fare, q1_fare::DECIMAL(30, 6) AS q1, q3_fare::DECIMAL(30, 6) AS q3
    FROM clean_trips JOIN quartiles USING (pulocationid, dolocationid)
)
SELECT
    vendorid, pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, total_amount,
    fare_amount, route_trips, q1_fare, q3_fare,
    if(fare > q3, 'high', 'low') AS side
FROM exact
WHERE greatest(fare - q3, q1 - fare) > 3 * greatest(q3 - q1, 1)
