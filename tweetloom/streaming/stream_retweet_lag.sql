-- uses: timely_tweets
SELECT retweet.id AS retweet_id, original.id AS original_id, retweet."user".id_str AS retweeter,
    original."user".id_str AS author, date_diff('second', original.ts, retweet.ts) AS lag_seconds
FROM timely_tweets AS retweet
JOIN timely_tweets AS original ON retweet.retweeted_status.id_str = original.id_str
WHERE lag_seconds BETWEEN 0 AND 86400
