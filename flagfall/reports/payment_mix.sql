-- Means of payment by month and pickup zone.
-- uses: clean_trips
SELECT
    date_trunc('month', pickup_date)::DATE AS month_start,
    pulocationid,
    count(*) AS trips,
    count(*) FILTER (payment_type = 1) AS card_trips,
    count(*) FILTER (payment_type = 2) AS cash_trips,
    count(*) FILTER (payment_type = 3) AS no_charge_trips,
    count(*) FILTER (payment_type = 4) AS dispute_trips,
    count(*) FILTER ((payment_type BETWEEN 1 AND 4) IS NOT TRUE) AS other_trips,
    count(*) FILTER (payment_type = 1 AND fare_amount > 0) / count(*) AS tipping_coverage,
    coalesce(sum(total_amount) FILTER (payment_type = 1), 0) / nullif(sum(total_amount), 0) AS card_revenue_share
FROM clean_trips
GROUP BY ALL
