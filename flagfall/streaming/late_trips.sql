-- The trips that first arrive after the first run for their month.
-- uses: trip_deliveries
SELECT
    vendorid, pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, total_amount,
    due_run_id,
    run_id AS first_run_id,
    (make_timestamp(epoch_us(started_at))::DATE - pickup_ts::DATE)::INT AS delay_days
FROM trip_deliveries
JOIN (SELECT date_trunc('month', month_start) AS due_month, min(run_id) AS due_run_id FROM landing_runs GROUP BY ALL)
    ON due_month = date_trunc('month', pickup_ts)
LEFT JOIN landing_runs USING (run_id)
WHERE is_first AND run_id > due_run_id
