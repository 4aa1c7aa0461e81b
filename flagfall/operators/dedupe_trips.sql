-- The surviving copy of each trip.
-- uses: ranked_copies
SELECT DISTINCT * EXCLUDE (run_id, place) FROM ranked_copies WHERE place = 1
