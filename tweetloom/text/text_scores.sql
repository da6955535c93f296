-- uses: censor_text, topic_word_counts
SELECT id, favorite_count AS fav_cnt, "user".followers_count AS fl_cnt, retweet_count AS rt_cnt,
    text AS tweet, epochtime, censored, impact_score, concat('{', members, '}') AS freqmap
FROM english_tweets
JOIN censor_text USING (id)
LEFT JOIN (
    SELECT id, string_agg('"' || word || '":' || word_count, ',' ORDER BY word) AS members
    FROM topic_word_counts
    GROUP BY id
) USING (id)
