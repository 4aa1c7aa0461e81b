-- Every refund with its nearest charge.
-- uses: flag_trips
WITH matched AS (
    SELECT
        r.* EXCLUDE (reject_reason),
        count(c.total_amount) AS candidates,
        first(
            {'total': c.total_amount, 'is_clean': c.reject_reason = ''}
            ORDER BY abs(c.total_amount::DECIMAL(30, 6) + r.total_amount::DECIMAL(30, 6)), c.total_amount
        ) AS charge
    FROM (FROM flag_trips WHERE total_amount < 0) AS r
    LEFT JOIN (FROM flag_trips WHERE total_amount > 0) AS c
        ON c.pickup_ts = r.pickup_ts
        AND (c.vendorid, c.dropoff_ts, c.pulocationid, c.dolocationid, c.trip_distance)
            IS NOT DISTINCT FROM (r.vendorid, r.dropoff_ts, r.pulocationid, r.dolocationid, r.trip_distance)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (charge),
    charge.total AS charge_total,
    charge.is_clean AS charge_is_clean,
    CASE WHEN candidates = 0 THEN 'none' WHEN charge.total = -total_amount THEN 'full' ELSE 'partial' END AS match_kind
FROM matched
