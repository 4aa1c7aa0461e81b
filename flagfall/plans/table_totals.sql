-- The control totals of the five tables.
-- uses: clean_trips, quarantine_trips, zone_hour_earnings, tipping_behavior, dq_scorecard
SELECT
    'clean_trips' AS table_name,
    count(*) AS row_count,
    count(DISTINCT [pickup_date]) AS partition_count,
    count(*) AS trips,
    coalesce(fsum(total_amount), 0) AS amount
FROM clean_trips
UNION ALL
SELECT 'quarantine_trips', count(*), count(DISTINCT [pickup_date]), count(*), coalesce(fsum(total_amount), 0)
FROM quarantine_trips
UNION ALL
SELECT 'zone_hour_earnings', count(*), NULL, coalesce(sum(trips), 0)::BIGINT, coalesce(fsum(total_revenue), 0)
FROM zone_hour_earnings
UNION ALL
SELECT 'tipping_behavior', count(*), NULL, coalesce(sum(trips), 0)::BIGINT, NULL FROM tipping_behavior
UNION ALL
SELECT 'dq_scorecard', count(*), NULL, coalesce(sum(rows_failed), 0)::BIGINT, NULL FROM dq_scorecard
