-- Rejections by vendor and day.
-- uses: judged_trips
WITH daily AS (
    SELECT vendorid, pickup_date, count(*) AS trips, count(*) FILTER (reject_reason <> '') AS rejected
    FROM judged_trips
    GROUP BY ALL
), broken AS (
    SELECT vendorid, pickup_date, rule, count(*) AS n
    FROM (SELECT *, unnest(string_split(reject_reason, ',')) AS rule FROM judged_trips WHERE reject_reason <> '')
    GROUP BY ALL
)
SELECT
    *,
    rejected / trips AS reject_share,
    (
        SELECT first(rule ORDER BY n DESC, rule)
        FROM broken AS b
        WHERE b.vendorid IS NOT DISTINCT FROM d.vendorid AND b.pickup_date IS NOT DISTINCT FROM d.pickup_date
    ) AS top_rule,
    (
        SELECT sum(p.rejected) / sum(p.trips)
        FROM daily AS p
        WHERE p.vendorid IS NOT DISTINCT FROM d.vendorid AND d.pickup_date - p.pickup_date BETWEEN 1 AND 7
    ) AS prior_share
FROM daily AS d
