-- Every distinct text in the records, with the number and the UTC time that it reads as.
-- uses: records
WITH texts AS (
    SELECT DISTINCT text, trim(text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (UNPIVOT (SELECT * EXCLUDE (run_id) FROM records) ON COLUMNS(*) INTO NAME field VALUE text)
), matched AS (
    SELECT
        text,
        CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(bare AS DOUBLE) END AS n,
        regexp_extract(
            bare,
            '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?)?'
                || '(?:Z|([+-])(\d\d)(?::?([0-5]\d))?)?)?$',
            ['day', 'h', 'm', 's', 'fraction', 'sign', 'offset_h', 'offset_m']
        ) AS t
    FROM texts
), shifted AS (
    SELECT *, (('0' || t.offset_h)::INT * 60 + ('0' || t.offset_m)::INT) * if(t.sign = '-', -1, 1) AS offset_minutes
    FROM matched
)
SELECT
    text,
    CASE WHEN isfinite(n) THEN n + 0 END AS as_double,
    CASE WHEN isfinite(n) THEN try_cast(trunc(n) AS INT) END AS as_int,
    CASE WHEN t.day >= '0001' AND abs(offset_minutes) <= 18 * 60 THEN
        try_cast(t.day AS DATE)::TIMESTAMP
            + to_minutes(('0' || t.h)::INT * 60 + ('0' || t.m)::INT - offset_minutes)
            + to_microseconds(('0' || t.s || rpad(t.fraction, 6, '0'))::BIGINT)
    END AS as_time
FROM shifted
