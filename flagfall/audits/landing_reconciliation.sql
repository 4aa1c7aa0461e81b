-- What became of every record of every run.
-- uses: judged_copies
WITH copies AS (
    SELECT
        run_id,
        pickup_ts,
        CASE
            WHEN lag(run_id) OVER (trip ORDER BY run_id) = run_id THEN 'repeated'
            WHEN min(run_id) OVER trip < run_id THEN 'known'
            WHEN arg_min(reject_reason, place) OVER trip = '' THEN 'clean'
            ELSE 'rejected'
        END AS fate
    FROM judged_copies
    WINDOW trip AS (
        PARTITION BY vendorid, pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, total_amount
    )
)
SELECT
    run_id,
    month_start,
    count(fate) AS raw_rows,
    count(*) FILTER (fate = 'repeated') AS repeated_rows,
    count(*) FILTER (fate = 'known') AS known_trips,
    count(*) FILTER (fate = 'clean') AS new_clean,
    count(*) FILTER (fate = 'rejected') AS new_rejected,
    CASE WHEN month_start IS NOT NULL
        THEN count(*) FILTER (date_trunc('month', pickup_ts) <> date_trunc('month', month_start)) END AS outside_month
FROM copies FULL JOIN landing_runs USING (run_id)
GROUP BY run_id, month_start
