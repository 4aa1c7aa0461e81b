-- Every response with its list of objects, which is null unless the response is an OK array of objects.
WITH arrays AS (
    SELECT
        * EXCLUDE (body),
        json_extract(
            CASE WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\[') THEN body END, '$[*]'
        ) AS elements
    FROM feed_pages
)
SELECT
    * EXCLUDE (elements),
    CASE WHEN len([e FOR e IN elements IF json_type(e) = 'OBJECT']) = len(elements) THEN elements END AS objects
FROM arrays
