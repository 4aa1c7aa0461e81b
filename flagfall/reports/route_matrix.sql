-- The origin-destination table.
-- uses: clean_trips
SELECT
    pulocationid, dolocationid, pu_borough, pu_zone, do_borough, do_zone,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS share_of_origin,
    coalesce(fsum(total_amount), 0) AS revenue,
    favg(trip_distance) AS mean_distance,
    list(duration_min ORDER BY duration_min)[(count(*) + 1) // 2] AS median_duration,
    list(duration_min ORDER BY duration_min)[(9 * count(*) + 9) // 10] AS p90_duration
FROM clean_trips
GROUP BY pulocationid, dolocationid, pu_borough, pu_zone, do_borough, do_zone
