-- uses: english_tweets
SELECT CAST(ts AS DATE) AS day, lower(token) AS word, count(*) AS use_count,
    count(DISTINCT id) AS tweet_count, count(DISTINCT "user".id) AS author_count
FROM english_tweets, unnest(banned_tokens) AS used(token)
GROUP BY ALL
