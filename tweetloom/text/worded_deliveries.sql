-- uses: checked_deliveries, word_lists_load
SELECT delivery.*, stop,
    CAST(epoch(ts) AS BIGINT) AS epochtime,
    CAST(favorite_count AS HUGEINT) + "user".followers_count + retweet_count AS audience,
    [
        token FOR token IN regexp_extract_all(text, '[A-Za-z0-9]+')
        IF list_contains(banned, lower(token))
    ] AS banned_tokens,
    [
        run FOR run IN regexp_extract_all(text, '[A-Za-z0-9''-]+')
        IF regexp_matches(run, '[A-Za-z]') AND NOT list_contains(stop, lower(run))
    ] AS topic_words,
    CAST(len([
        run FOR run IN regexp_extract_all(
            regexp_replace(text, '(https?|ftp)://[^ \\trn/$.?#][^ \\trn]*', '', 'g'),
            '[A-Za-z0-9''-]+'
        )
        IF regexp_matches(run, '[A-Za-z]') AND NOT list_contains(stop, lower(run))
    ]) AS INTEGER) AS word_count,
    CAST(word_count * audience AS DOUBLE) AS impact_score
FROM checked_deliveries AS delivery, (
    SELECT coalesce(list(word) FILTER (list_name = 'stop_words'), []) AS stop,
        coalesce(list(word) FILTER (list_name = 'banned_words'), []) AS banned
    FROM word_lists_load
)
WHERE lang = 'en'
