-- Rule violations per landing, repeats included.
-- uses: judged_copies, rule_names
SELECT
    run_id,
    rule,
    count(*) FILTER (list_contains(string_split(reject_reason, ','), rule)) AS rows_failed,
    count(*) AS total_rows,
    round((rows_failed / total_rows * 100)::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS pct_of_total
FROM (SELECT run_id, reject_reason, unnest((SELECT list(rule) FROM rule_names)) AS rule FROM judged_copies)
GROUP BY run_id, rule
