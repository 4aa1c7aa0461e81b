-- Durations over their route's median, by borough, weekday and hour.
-- uses: clean_trips
WITH moving AS (
    FROM clean_trips WHERE duration_min > 0
), medians AS (
    SELECT pulocationid, dolocationid, list(duration_min ORDER BY duration_min)[(count(*) + 1) // 2] AS usual
    FROM moving
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT
    pu_borough, day_of_week, pickup_hour,
    count(*) AS trips,
    count(DISTINCT (pulocationid, dolocationid)) AS routes,
    avg(duration_min / usual) AS mean_ratio,
    count(*) FILTER (duration_min > 2 * usual) AS slow_trips
FROM moving JOIN medians USING (pulocationid, dolocationid)
GROUP BY ALL
