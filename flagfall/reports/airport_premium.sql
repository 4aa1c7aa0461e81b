-- Earnings per minute of airport trips and of other trips.
-- uses: clean_trips
SELECT
    pu_borough,
    pickup_hour,
    count(*) FILTER (is_airport_trip) AS airport_trips,
    count(*) FILTER (NOT is_airport_trip) AS other_trips,
    sum(total_amount) FILTER (is_airport_trip) / nullif(sum(duration_min) FILTER (is_airport_trip), 0)
        AS airport_per_min,
    sum(total_amount) FILTER (NOT is_airport_trip) / nullif(sum(duration_min) FILTER (NOT is_airport_trip), 0)
        AS other_per_min,
    airport_per_min / nullif(other_per_min, 0) AS premium
FROM clean_trips
WHERE total_amount IS NOT NULL
GROUP BY pu_borough, pickup_hour
HAVING count(*) >= 20
