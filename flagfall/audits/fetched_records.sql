-- The records that the recorded fetches land, with each fetch as a run.
-- uses: extract_months
SELECT fetch_id AS run_id, * EXCLUDE (fetch_id) FROM extract_months
