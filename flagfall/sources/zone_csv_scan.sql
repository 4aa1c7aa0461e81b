-- The zones with typed ids.
SELECT
    CASE WHEN regexp_full_match(locationid, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        THEN try_cast(trunc(try_cast(locationid AS DOUBLE)) AS INT) END AS zone_id,
    nullif(borough, '') AS borough,
    nullif(zone_name, '') AS zone
FROM zone_lookup
