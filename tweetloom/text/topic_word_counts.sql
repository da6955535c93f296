-- uses: english_tweets
SELECT id, word, CAST(count(*) AS INTEGER) AS word_count
FROM (SELECT id, unnest(topic_words) AS word FROM english_tweets)
GROUP BY id, word
