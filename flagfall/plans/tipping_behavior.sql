-- Card tips by borough, hour, distance band and airport flag, with the exact median.
-- uses: clean_trips
SELECT
    pu_borough, pickup_hour, distance_band, is_airport_trip,
    count(*) AS trips,
    round((favg(tip_pct) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS avg_tip_pct,
    round((quantile_disc(tip_pct, 0.5) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS median_tip_pct,
    round((count(*) FILTER (tip_amount = 0) / count(*) * 100)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS pct_no_tip
FROM clean_trips
WHERE payment_type = 1 AND fare_amount > 0
GROUP BY ALL
HAVING count(*) >= 20
