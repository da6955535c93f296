-- uses: tweets_table
SELECT user_id_str, string_agg(hashtags, ',' ORDER BY created_at NULLS FIRST, id) AS hash,
    count(*) AS tweet_count
FROM tweets_table
GROUP BY user_id_str
