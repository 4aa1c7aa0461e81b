-- Each trip's surviving copy with its derived columns and reasons.
-- uses: judged_copies
SELECT DISTINCT * EXCLUDE (run_id, place) FROM judged_copies WHERE place = 1
