-- The quarantined trips judged again, with limits of 720 minutes and 100 mph and missing passenger counts allowed.
-- uses: quarantine_trips, zone_csv_scan
WITH rejudged AS (
    SELECT
        *,
        coalesce(array_to_string([
            rule FOR rule IN string_split(reject_reason, ',')
            IF CASE rule
                WHEN 'trip_too_long' THEN duration_min > 720
                WHEN 'impossible_speed' THEN avg_mph > 100
                WHEN 'bad_passenger_count' THEN passenger_count IS NOT NULL
                ELSE true
            END
        ], ','), '') AS new_reason
    FROM quarantine_trips
)
SELECT
    vendorid, pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, total_amount,
    reject_reason AS old_reason,
    new_reason,
    new_reason = '' AS released,
    origin.borough AS pu_borough,
    origin.zone AS pu_zone,
    destination.borough AS do_borough,
    destination.zone AS do_zone
FROM rejudged
LEFT JOIN zone_csv_scan AS origin ON origin.zone_id = if(new_reason = '', pulocationid, NULL)
LEFT JOIN zone_csv_scan AS destination ON destination.zone_id = if(new_reason = '', dolocationid, NULL)
