-- Spells of pickups at most ten minutes apart.
-- uses: dedupe_trips
WITH breaks AS (
    SELECT
        pulocationid,
        pickup_ts,
        pickup_ts > lag(pickup_ts) OVER (PARTITION BY pulocationid ORDER BY pickup_ts) + INTERVAL 10 MINUTE
            AS after_break
    FROM dedupe_trips
    WHERE pickup_ts IS NOT NULL AND pulocationid IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY pulocationid ORDER BY pickup_ts) AS spell FROM breaks
)
SELECT pulocationid, min(pickup_ts) AS first_pickup_ts, max(pickup_ts) AS last_pickup_ts, count(*) AS trips
FROM numbered
GROUP BY pulocationid, spell
