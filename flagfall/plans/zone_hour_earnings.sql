-- Revenue by pickup zone, weekday and hour.
-- uses: earnings_by_run
SELECT * EXCLUDE (run_id) FROM earnings_by_run
