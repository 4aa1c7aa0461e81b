-- The total variation distance between consecutive months, per field.
-- uses: clean_trips
WITH categories AS (
    SELECT month_start, field_name, category
    FROM (
        SELECT
            date_trunc('month', pickup_date)::DATE AS month_start,
            COLUMNS([
                'vendorid', 'payment_type', 'passenger_count', 'pulocationid', 'pickup_hour', 'distance_band'
            ])::VARCHAR
        FROM clean_trips
    ) UNPIVOT INCLUDE NULLS (category FOR field_name IN (COLUMNS(* EXCLUDE (month_start))))
), sizes AS (
    SELECT date_trunc('month', pickup_date)::DATE AS month_start, count(*) AS trips FROM clean_trips GROUP BY ALL
), compared AS (
    SELECT
        this.month_start, field_name, category, this.trips, earlier.trips AS previous_trips,
        count(*) FILTER (c.month_start = this.month_start) AS n,
        count(*) FILTER (c.month_start = earlier.month_start) AS previous_n
    FROM sizes AS this
    JOIN sizes AS earlier ON earlier.month_start = this.month_start - INTERVAL 1 MONTH
    JOIN categories AS c ON c.month_start BETWEEN earlier.month_start AND this.month_start
    GROUP BY ALL
)
SELECT
    month_start, field_name, trips, previous_trips,
    sum(abs(n / trips - previous_n / previous_trips)) / 2 AS drift,
    count(*) FILTER (previous_n = 0) AS new_values,
    count(*) FILTER (n = 0) AS lost_values
FROM compared
GROUP BY ALL
