-- Revenue by month, borough and zone, with subtotals.
-- uses: clean_trips
SELECT
    CASE grouping(month_start, pu_borough, pu_zone)
        WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'month' ELSE 'all' END AS grain,
    month_start, pu_borough, pu_zone,
    count(*) AS trips,
    coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
    coalesce(fsum(total_amount), 0) AS revenue,
    coalesce(fsum(tip_amount), 0) AS tips,
    count(DISTINCT pickup_date) AS active_days,
    revenue / nullif(fsum(duration_min), 0) AS revenue_per_min
FROM (SELECT *, date_trunc('month', pickup_date)::DATE AS month_start FROM clean_trips)
GROUP BY ROLLUP (month_start, pu_borough, pu_zone)
