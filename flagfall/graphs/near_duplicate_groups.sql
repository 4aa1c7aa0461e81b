-- Groups of trips linked by times at most 30 seconds apart, from all pairs and their closure.
-- uses: dedupe_trips
WITH RECURSIVE numbered AS (
    SELECT
        vendorid, pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, total_amount,
        (vendorid, pulocationid, dolocationid, trip_distance, total_amount)::VARCHAR AS ride,
        row_number() OVER (ORDER BY pickup_ts, dropoff_ts, ride) AS id
    FROM dedupe_trips
), links AS (
    SELECT a.id, b.id AS other
    FROM numbered AS a JOIN numbered AS b USING (ride)
    WHERE abs(epoch_us(a.pickup_ts) - epoch_us(b.pickup_ts)) <= 30000000
        AND abs(epoch_us(a.dropoff_ts) - epoch_us(b.dropoff_ts)) <= 30000000
), reached AS (
    SELECT id, other FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
), grouped AS (
    SELECT id, min(other) AS first_id, count(*) AS group_size FROM reached GROUP BY id HAVING count(*) > 1
)
SELECT
    trip.* EXCLUDE (ride, id),
    group_size,
    head.pickup_ts AS group_pickup_ts,
    head.dropoff_ts AS group_dropoff_ts,
    trip.id = first_id AS is_first
FROM grouped JOIN numbered AS trip ON trip.id = grouped.id JOIN numbered AS head ON head.id = first_id
