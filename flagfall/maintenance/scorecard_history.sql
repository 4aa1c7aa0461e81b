-- The scorecard as it stood after each run.
-- uses: judged_copies, rule_names
WITH survivors AS (
    SELECT runs.run_id, string_split(reject_reason, ',') AS broken
    FROM landing_runs AS runs JOIN judged_copies AS copies ON copies.run_id <= runs.run_id
    QUALIFY row_number() OVER (
        PARTITION BY
            runs.run_id, vendorid, pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, total_amount
        ORDER BY place
    ) = 1
), counts AS (
    SELECT
        run_id,
        rule,
        make_timestamp(epoch_us(started_at))::DATE AS run_date,
        count(*) FILTER (list_contains(broken, rule)) AS rows_failed,
        count(broken) AS total_rows
    FROM (SELECT *, unnest((SELECT list(rule) FROM rule_names)) AS rule FROM landing_runs)
    LEFT JOIN survivors USING (run_id)
    GROUP BY ALL
)
SELECT
    *,
    round((rows_failed / nullif(total_rows, 0) * 100)::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS pct_of_total,
    rows_failed - lag(rows_failed) OVER (PARTITION BY rule ORDER BY run_id) AS failed_change
FROM counts
