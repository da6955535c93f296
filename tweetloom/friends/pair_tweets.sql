-- uses: kept_deliveries
SELECT kind, least(author, target) AS uid, greatest(author, target) AS cid, author, target,
    id, id_str, text AS content, hashtags, ts, received_ts
FROM (
    SELECT *, "user".id_str AS author, unnest(['reply', 'retweet']) AS kind,
        unnest([in_reply_to_user_id_str, retweeted_status."user".id_str]) AS target
    FROM kept_deliveries
)
WHERE target IS NOT NULL
