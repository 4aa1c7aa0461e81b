-- Each borough's daily revenue and its trend.
-- uses: clean_trips
WITH daily AS (
    SELECT pu_borough, pickup_date, count(*) AS trips, coalesce(fsum(total_amount), 0) AS revenue
    FROM clean_trips
    GROUP BY ALL
)
SELECT
    d.pu_borough, d.pickup_date, d.trips, d.revenue,
    sum(e.revenue) FILTER (d.pickup_date - e.pickup_date < 7) / 7 AS mean_7d,
    sum(e.revenue) FILTER (e.pickup_date >= date_trunc('month', d.pickup_date)) AS month_to_date,
    d.revenue / nullif(sum(e.revenue) FILTER (d.pickup_date - e.pickup_date = 7), 0) AS week_ratio
FROM daily AS d JOIN daily AS e ON e.pu_borough IS NOT DISTINCT FROM d.pu_borough AND e.pickup_date <= d.pickup_date
GROUP BY d.pu_borough, d.pickup_date, d.trips, d.revenue
