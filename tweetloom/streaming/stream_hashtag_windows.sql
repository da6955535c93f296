-- uses: timely_tweets, tag_uses
SELECT date_trunc('hour', tweet.ts) AS window_start, tag, count(DISTINCT id) AS tweet_count,
    count(DISTINCT id) FILTER (retweeted_status."user".id_str IS NOT NULL) AS retweet_count
FROM timely_tweets AS tweet
JOIN tag_uses USING (id)
GROUP BY ALL
