-- How many trips each rule rejected.
-- uses: judged_trips
SELECT
    rule,
    count(*) AS rows_failed,
    total_rows,
    round((count(*) / total_rows * 100)::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS pct_of_total,
    DATE '2023-05-01' AS run_date
FROM (SELECT unnest(string_split(reject_reason, ',')) AS rule, count(*) OVER () AS total_rows FROM judged_trips)
WHERE rule <> ''
GROUP BY rule, total_rows
