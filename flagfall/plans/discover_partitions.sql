-- The clean table's dates, of which those from March 2023 on are discovered late.
-- uses: clean_trips
SELECT pickup_date, pickup_date >= DATE '2023-03-01' AS is_new, count(*) AS trips FROM clean_trips GROUP BY ALL
