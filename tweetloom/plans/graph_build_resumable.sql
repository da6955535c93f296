-- uses: tweets_table, users_table, friend_table
WITH members AS (SELECT DISTINCT unnest([uid, cid]) AS member FROM friend_table),
exported AS (FROM members WHERE member <> '' AND NOT regexp_matches(member, '<SEP>|[\r\n]'))
SELECT 'tweets_table' AS stage, count(*) AS row_count FROM tweets_table
UNION ALL SELECT 'users_table', count(*) FROM users_table
UNION ALL SELECT 'reply_pairs', count(*) FROM reply_pairs
UNION ALL SELECT 'retweet_pairs', count(*) FROM retweet_pairs
UNION ALL SELECT 'user_hashtags', count(*) FROM user_hashtags
UNION ALL SELECT 'friend_table', count(*) FROM friend_table
UNION ALL SELECT 'adjacency_documents', count(*) FROM members
UNION ALL SELECT 'adjacency_export', count(*) FROM exported
UNION ALL SELECT 'keyed_table', count(*) FROM exported
