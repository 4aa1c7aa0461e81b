-- The three best ranks of each weekday and hour.
-- uses: zone_hour_earnings
SELECT
    day_of_week, pickup_hour, pu_borough, pu_zone, rank_in_slot, trips, revenue_per_min,
    total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY day_of_week, pickup_hour), 0) AS revenue_share
FROM zone_hour_earnings
QUALIFY revenue_per_min IS NOT NULL AND rank_in_slot <= 3
