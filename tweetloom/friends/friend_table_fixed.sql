-- uses: friend_table
SELECT uid, cid, intscore, hscore, friend.cid_hash AS uid_hash, friend.uid_hash AS cid_hash,
    tweet AS abs_latest, ts_tw AS latest_ts, tweet_id AS latest_id
FROM friend_table AS friend
JOIN pair_tables USING (uid, cid)
QUALIFY row_number() OVER (
    PARTITION BY uid, cid ORDER BY ts_tw DESC NULLS LAST, tweet_id DESC, kind = 'reply'
) = 1
