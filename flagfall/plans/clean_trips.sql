-- The trips that break no rule, with their zone names.
-- uses: judged_trips, zone_csv_scan
SELECT
    t.dolocationid,
    t.pulocationid,
    t.* EXCLUDE (dolocationid, pulocationid, pickup_date),
    origin.borough AS pu_borough,
    origin.zone AS pu_zone,
    destination.borough AS do_borough,
    destination.zone AS do_zone,
    t.pickup_date
FROM judged_trips AS t
LEFT JOIN zone_csv_scan AS origin ON origin.zone_id = t.pulocationid
LEFT JOIN zone_csv_scan AS destination ON destination.zone_id = t.dolocationid
WHERE reject_reason = ''
