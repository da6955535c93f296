-- uses: tweets_table
SELECT retweet_id_str, min(org_auth_str) AS org_auth_str, count(*) AS retweet_count,
    count(DISTINCT user_id_str) AS retweeter_count, min(created_at) AS first_ts,
    list(created_at ORDER BY created_at NULLS LAST)[(count(created_at) + 1) // 2] AS half_ts,
    max(created_at) AS last_ts,
    retweet_id_str IN (SELECT id_str FROM tweets_table) AS original_seen
FROM tweets_table
WHERE retweet_id_str IS NOT NULL
GROUP BY retweet_id_str
