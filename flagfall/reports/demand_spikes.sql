-- The zone-hours far above the same hour of earlier weeks.
-- uses: clean_trips
WITH counts AS (
    SELECT pulocationid, pickup_date, pickup_hour, count(*) AS trips FROM clean_trips GROUP BY ALL
), baselines AS (
    SELECT * FROM (SELECT *, pickup_date - unnest([7, 14, 21, 28]) AS baseline FROM counts)
    WHERE baseline IN (SELECT pickup_date FROM counts)
), compared AS (
    SELECT
        b.pulocationid, b.pickup_date, b.pickup_hour, b.trips,
        count(*)::INT AS baseline_days,
        avg(coalesce(c.trips, 0)) AS expected
    FROM baselines AS b
    LEFT JOIN counts AS c
        ON c.pulocationid = b.pulocationid AND c.pickup_hour = b.pickup_hour AND c.pickup_date = b.baseline
    GROUP BY ALL
)
SELECT *, (trips - expected) / sqrt(expected + 1) AS score FROM compared WHERE baseline_days >= 3 AND score >= 4
