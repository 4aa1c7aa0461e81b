-- The member names in each landing's objects.
WITH objects AS (
    SELECT run_id, row_number() OVER () AS line, line_text
    FROM bronze_lines
    WHERE json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
), members AS (
    SELECT run_id, line, member.key AS field_name, arg_max(member.type, member.id) AS kind
    FROM objects, json_each(line_text) AS member
    GROUP BY ALL
), seen AS (
    SELECT run_id, field_name, count(*) AS present, count(*) FILTER (kind NOT IN ('VARCHAR', 'NULL')) AS other
    FROM members
    GROUP BY ALL
), expected AS (
    SELECT run_id, true AS known, unnest([
        'vendorid', 'passenger_count', 'ratecodeid', 'pulocationid', 'dolocationid', 'payment_type', 'trip_distance',
        'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount',
        'congestion_surcharge', 'airport_fee', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'store_and_fwd_flag'
    ]) AS field_name
    FROM (SELECT DISTINCT run_id FROM bronze_lines)
)
SELECT
    run_id,
    field_name,
    CASE WHEN known IS NULL THEN 'unknown' WHEN present IS NULL THEN 'missing' ELSE 'expected' END AS status,
    coalesce(total, 0) AS object_lines,
    coalesce(present, 0) AS present_lines,
    coalesce(other, 0) AS non_string_lines
FROM seen
FULL JOIN expected USING (run_id, field_name)
LEFT JOIN (SELECT run_id, count(*) AS total FROM objects GROUP BY run_id) USING (run_id)
