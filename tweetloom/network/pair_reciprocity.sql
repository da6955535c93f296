-- uses: pair_tweets
SELECT uid, cid,
    count(*) FILTER (author = uid) AS uid_to_cid,
    count(*) FILTER (author = cid) AS cid_to_uid,
    least(uid_to_cid, cid_to_uid) / greatest(uid_to_cid, cid_to_uid) AS reciprocity,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM pair_tweets
WHERE uid <> cid
GROUP BY uid, cid
