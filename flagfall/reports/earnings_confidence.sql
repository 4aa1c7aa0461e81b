-- Revenue per minute with its standard error, from each trip's own residual.
-- uses: clean_trips
WITH rated AS (
    SELECT *, fsum(coalesce(total_amount, 0)) OVER peers / nullif(fsum(duration_min) OVER peers, 0) AS rate
    FROM clean_trips
    WHERE pu_borough <> 'Unknown'
    WINDOW peers AS (PARTITION BY pu_borough, pu_zone, day_of_week, pickup_hour)
), errors AS (
    SELECT
        pu_borough, pu_zone, day_of_week, pickup_hour,
        count(*) AS trips,
        max(rate) AS revenue_per_min,
        stddev_samp(coalesce(total_amount, 0) - rate * duration_min) / sqrt(count(*)) / avg(duration_min)
            AS standard_error
    FROM rated
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT
    *,
    revenue_per_min + 2 * standard_error
        >= max(revenue_per_min - 2 * standard_error) OVER (PARTITION BY day_of_week, pickup_hour) AS may_be_best
FROM errors
