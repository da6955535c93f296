-- uses: pair_tweets, user_tag_counts
SELECT uid, cid, mine.tag, mine.uses AS uid_uses, theirs.uses AS cid_uses
FROM (SELECT DISTINCT uid, cid FROM pair_tweets)
JOIN user_tag_counts AS mine ON mine.user_id_str = uid
JOIN user_tag_counts AS theirs ON theirs.user_id_str = cid AND theirs.tag = mine.tag
