-- uses: worded_deliveries
SELECT id,
    array_to_string([
        CASE
            WHEN length(piece) > 2 AND list_contains(banned_tokens, piece)
                THEN piece[1] || repeat('*', length(piece) - 2) || piece[-1]
            ELSE piece
        END
        FOR piece IN regexp_extract_all(text, '[A-Za-z0-9]+|[^A-Za-z0-9]+')
    ], '') AS censored,
    CAST(len(effective) AS INTEGER) AS word_count,
    CAST(len(effective) * audience AS DOUBLE) AS impact_score
FROM (
    SELECT id, text, banned_tokens, audience,
        [
            run FOR run IN regexp_extract_all(
                regexp_replace(text, '(https?|ftp)://[^ \t\r\n/$.?#][^ \t\r\n]*', '', 'g'),
                '[A-Za-z0-9''-]+'
            )
            IF regexp_matches(run, '[A-Za-z]') AND NOT list_contains(stop, lower(run))
        ] AS effective
    FROM worded_deliveries
    WHERE (reason IS NULL OR reason = 'hashtags') AND text <> '' AND created_at <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_no) = 1
)
