-- The quickest chain of legs between any two connected zones.
-- uses: clean_trips
WITH RECURSIVE timed AS (
    SELECT pulocationid, dolocationid, (floor(epoch(dropoff_ts)) - floor(epoch(pickup_ts)))::BIGINT AS took
    FROM clean_trips
    WHERE duration_min > 0 AND pulocationid <> dolocationid
), direct AS (
    SELECT
        pulocationid AS from_zone_id,
        dolocationid AS to_zone_id,
        list(took ORDER BY took)[(count(*) + 1) // 2] AS direct_seconds
    FROM timed
    GROUP BY ALL
    HAVING count(*) >= 5
), paths (from_zone_id, to_zone_id, travel_seconds, legs) USING KEY (from_zone_id, to_zone_id) AS (
    SELECT *, 1 FROM direct
    UNION ALL
    SELECT p.from_zone_id, d.to_zone_id, min(p.travel_seconds + d.direct_seconds), min(p.legs) + 1
    FROM paths AS p
    JOIN direct AS d ON d.from_zone_id = p.to_zone_id AND d.to_zone_id <> p.from_zone_id
    LEFT JOIN recurring.paths AS known ON known.from_zone_id = p.from_zone_id AND known.to_zone_id = d.to_zone_id
    WHERE known.travel_seconds IS NULL OR p.travel_seconds + d.direct_seconds < known.travel_seconds
    GROUP BY p.from_zone_id, d.to_zone_id
)
SELECT * FROM paths LEFT JOIN direct USING (from_zone_id, to_zone_id)
