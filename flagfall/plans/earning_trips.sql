-- The clean trips as a single version, for earnings_by_run.
-- uses: clean_trips
SELECT 0::BIGINT AS run_id, * FROM clean_trips
