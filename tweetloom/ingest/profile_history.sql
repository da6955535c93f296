-- uses: user_sightings
SELECT user_id_str, CAST(row_number() OVER in_time AS INTEGER) AS version_no,
    screen_name, description, ts AS valid_from, lead(ts) OVER in_time AS valid_to
FROM (
    SELECT * FROM user_sightings
    WHERE user_id_str IS NOT NULL AND ts IS NOT NULL
    WINDOW seen AS (PARTITION BY user_id_str ORDER BY ts, id, is_author)
    QUALIFY row_number() OVER seen = 1
        OR screen_name IS DISTINCT FROM lag(screen_name) OVER seen
        OR description IS DISTINCT FROM lag(description) OVER seen
)
WINDOW in_time AS (PARTITION BY user_id_str ORDER BY ts, id, is_author)
