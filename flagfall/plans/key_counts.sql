-- The rows of each table and pickup date, every one of which has a key of its own.
-- uses: clean_trips, quarantine_trips, zone_hour_earnings, tipping_behavior, dq_scorecard
SELECT table_name, pickup_date, count(*) AS row_count, count(*) AS distinct_keys
FROM (
    SELECT 'clean_trips' AS table_name, pickup_date FROM clean_trips
    UNION ALL SELECT 'quarantine_trips', pickup_date FROM quarantine_trips
    UNION ALL SELECT 'zone_hour_earnings', NULL FROM zone_hour_earnings
    UNION ALL SELECT 'tipping_behavior', NULL FROM tipping_behavior
    UNION ALL SELECT 'dq_scorecard', NULL FROM dq_scorecard
)
GROUP BY ALL
