-- The combinations of broken rules.
-- uses: quarantine_trips
SELECT
    reject_reason,
    len(string_split(reject_reason, ','))::INT AS rule_count,
    count(*) AS trips,
    count(*) / (SELECT count(*) FROM quarantine_trips) AS share_of_rejected,
    coalesce(sum(total_amount::DECIMAL(30, 6)), 0)::DOUBLE AS amount
FROM quarantine_trips
GROUP BY reject_reason
