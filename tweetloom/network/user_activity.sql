-- uses: tweets_table, users_table, pair_tweets
SELECT member AS user_id_str,
    (SELECT count(*) FROM tweets_table AS t WHERE t.user_id_str = member) AS tweet_count,
    (SELECT count(*) FROM pair_tweets WHERE author = member AND kind = 'reply') AS replies_sent,
    (SELECT count(*) FROM pair_tweets WHERE author = member AND kind = 'retweet') AS retweets_sent,
    (SELECT count(*) FROM tweets_table WHERE replier_id_str = member) AS replies_received,
    (SELECT count(*) FROM tweets_table WHERE org_auth_str = member) AS retweets_received,
    (
        SELECT count(DISTINCT (uid, cid)) FROM pair_tweets WHERE member IN (uid, cid) AND uid <> cid
    ) AS contact_count,
    EXISTS (FROM users_table AS known WHERE known.user_id_str = member) AS has_profile
FROM (
    SELECT DISTINCT unnest([user_id_str, replier_id_str, org_auth_str]) AS member FROM tweets_table
)
WHERE member IS NOT NULL
