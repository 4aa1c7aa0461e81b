-- The verdict of each gate rule on the clean trips.
-- uses: clean_trips
WITH passing AS (
    SELECT
        count(*) AS total_rows,
        count(*) FILTER (fare_amount >= 0) AS fare_amount_non_negative,
        count(*) FILTER (total_amount >= 0) AS total_amount_non_negative,
        count(*) FILTER (trip_distance >= 0) AS trip_distance_non_negative,
        count(pulocationid) AS pulocationid_complete,
        count(dolocationid) AS dolocationid_complete,
        count(*) FILTER (passenger_count BETWEEN 1 AND 6) AS passenger_count_in_range
    FROM clean_trips
)
SELECT rule, total_rows - good AS rows_failed, total_rows, good = total_rows AS passed
FROM (UNPIVOT passing ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME rule VALUE good)
