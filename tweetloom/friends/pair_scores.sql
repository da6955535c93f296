-- uses: reply_pairs, retweet_pairs, hashtag_matches
SELECT uid, cid,
    coalesce(rp.count, 0) AS reply_count,
    coalesce(rt.count, 0) AS retweet_count,
    ln(1 + 2 * reply_count + retweet_count) AS intscore,
    CASE WHEN matches > 10 THEN 1 + ln(matches - 9) ELSE 1 END AS hscore,
    CASE WHEN rt.tweet IS NULL OR rp.tweet_id > rt.tweet_id THEN rp.tweet ELSE rt.tweet END
        AS abs_latest
FROM reply_pairs AS rp
FULL JOIN retweet_pairs AS rt USING (uid, cid)
LEFT JOIN (
    SELECT uid, cid, sum(uid_uses + cid_uses) AS matches FROM hashtag_matches GROUP BY uid, cid
) USING (uid, cid)
