-- Trips after dedupe, and trips rejected.
-- uses: judged_trips
SELECT count(*) AS total_rows, count(*) FILTER (reject_reason <> '') AS rejected_rows FROM judged_trips
