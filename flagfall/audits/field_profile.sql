-- A profile of each raw field. A record without weight keeps the fields listed when there are no others.
-- uses: records, read_texts
WITH counts AS (
    SELECT field_name, text, sum(weight)::BIGINT AS n
    FROM (SELECT *, 1 AS weight FROM records UNION ALL BY NAME SELECT 0 AS weight)
        UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(* EXCLUDE (run_id, weight))))
    GROUP BY ALL
), judged AS (
    SELECT
        *,
        CASE
            WHEN field_name = 'store_and_fwd_flag' THEN false
            WHEN field_name LIKE 'tpep%' THEN as_time IS NULL
            WHEN field_name LIKE '%id' OR field_name IN ('passenger_count', 'payment_type') THEN as_int IS NULL
            ELSE as_double IS NULL
        END AS unreadable
    FROM counts LEFT JOIN read_texts USING (text)
)
SELECT
    field_name,
    sum(n)::BIGINT AS total_rows,
    coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(n) FILTER (text IS NOT NULL AND unreadable), 0)::BIGINT AS unreadable_rows,
    count(text) AS distinct_texts,
    max(length(text))::INT AS max_length,
    first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_text,
    coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_rows
FROM judged
GROUP BY field_name
