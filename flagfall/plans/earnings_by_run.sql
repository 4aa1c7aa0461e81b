-- The ranked zone-hour earnings of each version of the clean trips.
-- uses: earning_trips
WITH sums AS (
    SELECT
        run_id, pu_borough, pu_zone, day_of_week, pickup_hour,
        count(*) AS trips,
        sum(total_amount::DECIMAL(30, 6))::DOUBLE AS revenue,
        count(total_amount) AS priced,
        sum(duration_min::DECIMAL(30, 6))::DOUBLE AS driven,
        sum(avg_mph::DECIMAL(30, 6))::DOUBLE / count(avg_mph) AS speed
    FROM earning_trips
    WHERE pu_borough <> 'Unknown'
    GROUP BY ALL
    HAVING count(*) >= 20
), rounded AS (
    SELECT
        run_id, pu_borough, pu_zone, day_of_week, pickup_hour, trips,
        round(revenue::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS total_revenue,
        round((revenue / priced)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS avg_fare,
        round((revenue / nullif(driven, 0))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS revenue_per_min,
        round(speed::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS avg_mph
    FROM sums
)
SELECT
    *,
    dense_rank() OVER (PARTITION BY run_id, day_of_week, pickup_hour ORDER BY revenue_per_min DESC NULLS LAST)::INT
        AS rank_in_slot
FROM rounded
