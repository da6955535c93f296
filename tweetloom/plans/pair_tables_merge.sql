-- uses: pair_tables
SELECT kind, uid, cid, count, tweet, ts_tw, tweet_id, action
FROM pair_tables
JOIN (
    SELECT kind, uid, cid,
        CASE
            WHEN min(received_ts) >= '2023-01-09' THEN 'inserted'
            WHEN max(received_ts) >= '2023-01-09' THEN 'updated'
            ELSE 'kept'
        END AS action
    FROM pair_tweets
    GROUP BY kind, uid, cid
) USING (kind, uid, cid)
