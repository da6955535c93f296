SELECT list_name, lower(entry) AS word, count(*) AS entry_count
FROM (
    SELECT 'stop_words' AS list_name, entry FROM stop_words
    UNION ALL
    SELECT 'popular_hashtags', entry FROM popular_hashtags
    UNION ALL
    SELECT 'banned_words', translate(
        entry,
        'abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'nopqrstuvwxyzabcdefghijklmNOPQRSTUVWXYZABCDEFGHIJKLM'
    )
    FROM banned_words
)
WHERE entry <> ''
GROUP BY ALL
