-- Each pickup zone's month beside the one before.
-- uses: clean_trips
WITH monthly AS (
    SELECT *, rank() OVER (PARTITION BY month_start ORDER BY n DESC)::INT AS place
    FROM (
        SELECT
            date_trunc('month', pickup_date)::DATE AS month_start, pulocationid,
            count(*) AS n, fsum(total_amount) AS money
        FROM clean_trips
        GROUP BY ALL
    )
), earlier AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM monthly
)
SELECT
    month_start,
    pulocationid,
    coalesce(monthly.n, 0) AS trips,
    coalesce(monthly.money, 0) AS revenue,
    coalesce(earlier.n, 0) AS previous_trips,
    coalesce(earlier.money, 0) AS previous_revenue,
    monthly.place AS trips_rank,
    earlier.place AS previous_rank,
    revenue / nullif(previous_revenue, 0) AS revenue_ratio
FROM monthly FULL JOIN earlier USING (month_start, pulocationid)
WHERE month_start IN (SELECT month_start FROM monthly)
