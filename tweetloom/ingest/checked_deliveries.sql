SELECT *,
    CASE
        WHEN lang IS NULL OR lang NOT IN ('en', 'ar', 'fr', 'in', 'pt', 'es', 'tr', 'ja')
            THEN 'language'
        WHEN id IS NULL OR id_str IS NULL THEN 'tweet_id'
        WHEN "user".id IS NULL OR "user".id_str IS NULL THEN 'user_id'
        WHEN text IS NULL THEN 'text'
        WHEN created_at IS NULL THEN 'created_at'
        WHEN coalesce(len(entities.hashtags), 0) = 0 THEN 'hashtags'
    END AS reason,
    CASE WHEN regexp_full_match(created_at, '\w{3} \w{3} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}')
        THEN make_timestamp(epoch_us(try_strptime(created_at[5:], '%b %d %H:%M:%S %z %Y')))
    END AS ts,
    make_timestamp(epoch_us(received_at)) AS received_ts,
    coalesce(array_to_string([tag.text FOR tag IN entities.hashtags], ','), '') AS hashtags
FROM raw_tweets
