-- The sliding days in which more than a fifth of a vendor's records are bad.
-- uses: judged_copies
SELECT
    vendorid,
    window_start,
    count(*) AS records,
    count(*) FILTER (reject_reason <> '') AS rejected,
    rejected / count(*) AS reject_share
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, pickup_ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM judged_copies
    WHERE pickup_ts IS NOT NULL
)
GROUP BY vendorid, window_start
HAVING count(*) >= 20 AND rejected * 5 > count(*)
