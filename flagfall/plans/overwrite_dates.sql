-- The silver partitions after the newest landing is written over all the others.
-- uses: judged_copies
WITH writes AS (
    SELECT *, run_id = (SELECT max(run_id) FROM judged_copies) AS rewritten FROM judged_copies
), survivors AS (
    SELECT *
    FROM writes
    QUALIFY row_number() OVER (
        PARTITION BY rewritten, vendorid, pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, total_amount
        ORDER BY place
    ) = 1
), written AS (
    SELECT
        if(reject_reason = '', 'clean_trips', 'quarantine_trips') AS table_name,
        pickup_date,
        count(*) AS row_count,
        coalesce(sum(total_amount::DECIMAL(30, 6)), 0)::DOUBLE AS amount,
        rewritten
    FROM survivors
    GROUP BY ALL
)
SELECT * FROM written QUALIFY rewritten = bool_or(rewritten) OVER (PARTITION BY table_name, pickup_date)
