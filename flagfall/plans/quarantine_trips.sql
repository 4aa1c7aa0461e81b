-- The trips that break a rule.
-- uses: judged_trips
SELECT * FROM judged_trips WHERE reject_reason <> ''
