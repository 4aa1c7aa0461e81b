-- The clean trips and their revenue under each pair of limits on duration and speed.
-- uses: judged_trips
WITH limits AS (
    SELECT max_minutes, unnest([40, 60, 80, 100, 150]) AS max_mph
    FROM (SELECT unnest([60, 120, 180, 360, 720, 1440]) AS max_minutes)
), otherwise_clean AS (
    SELECT coalesce(avg_mph, 0) AS speed, duration_min, total_amount
    FROM judged_trips
    WHERE reject_reason IN ('', 'trip_too_long', 'impossible_speed', 'trip_too_long,impossible_speed')
)
SELECT max_minutes, max_mph, count(speed) AS clean_trips, coalesce(fsum(total_amount), 0) AS clean_revenue
FROM limits LEFT JOIN otherwise_clean ON duration_min <= max_minutes AND speed <= max_mph
GROUP BY ALL
