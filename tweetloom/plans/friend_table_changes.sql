-- uses: pair_scores
WITH old_tags AS (
    SELECT user_id_str, tag, count(*) AS uses
    FROM tag_uses
    WHERE received_ts < '2023-01-09' AND tag NOT IN (SELECT lower(entry) FROM popular_hashtags)
    GROUP BY user_id_str, tag
), old_pairs AS (
    SELECT uid, cid, ln(1 + sum(if(kind = 'reply', 2, 1))) AS old_intscore,
        (
            SELECT 1 + ln(greatest(sum(a.uses + b.uses) - 9, 1))
            FROM old_tags AS a JOIN old_tags AS b USING (tag)
            WHERE a.user_id_str = uid AND b.user_id_str = cid
        ) AS old_hscore
    FROM pair_tweets
    WHERE received_ts < '2023-01-09'
    GROUP BY uid, cid
)
SELECT uid, cid, if(old_intscore IS NULL, 'inserted', 'updated') AS action,
    old_intscore, old_hscore, intscore, hscore, abs_latest
FROM pair_scores
LEFT JOIN old_pairs USING (uid, cid)
-- The latest text can change only with a new interaction, which changes intscore too.
WHERE old_intscore IS DISTINCT FROM intscore OR old_hscore <> hscore
