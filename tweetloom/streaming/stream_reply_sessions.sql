-- uses: timely_tweets, pair_tweets
WITH replies AS (
    SELECT uid, cid, author, ts,
        ts > lag(ts) OVER (PARTITION BY uid, cid ORDER BY ts) + INTERVAL 30 MINUTES AS opens
    FROM pair_tweets
    WHERE kind = 'reply' AND id IN (SELECT id FROM timely_tweets)
)
SELECT uid, cid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS reply_count,
    count(DISTINCT author) = 2 AS two_way
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY uid, cid ORDER BY ts) AS conversation
    FROM replies
)
GROUP BY uid, cid, conversation
