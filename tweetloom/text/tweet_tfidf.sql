-- uses: topic_word_counts
SELECT *, word_count * ln((SELECT count(*) FROM english_tweets) / tweet_count) AS tfidf
FROM (SELECT *, count(*) OVER (PARTITION BY word) AS tweet_count FROM topic_word_counts)
