-- uses: tweets_in_range, topic_word_counts
SELECT request_id, word, CAST(sum(word_count) AS BIGINT) AS term_count, count(*) AS tweet_count,
    sum(word_count) * ln(tweets / count(*)) AS score
FROM tweets_in_range
JOIN topic_word_counts USING (id)
GROUP BY request_id, word, tweets
