-- uses: pair_scores, user_hashtags
SELECT uid, cid, intscore, of_cid.hash AS uid_hash, of_uid.hash AS cid_hash,
    rp.tweet AS rp_tw, rt.tweet AS rt_tw, abs_latest,
    rp.ht_list AS rp_htlist, rt.ht_list AS rt_htlist,
    rt.tw_list AS rt_twlist, rp.tw_list AS rp_twlist, hscore
FROM pair_scores
LEFT JOIN reply_pairs AS rp USING (uid, cid)
LEFT JOIN retweet_pairs AS rt USING (uid, cid)
LEFT JOIN user_hashtags AS of_uid ON of_uid.user_id_str = uid
LEFT JOIN user_hashtags AS of_cid ON of_cid.user_id_str = cid
