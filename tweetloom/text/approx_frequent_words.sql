-- uses: topic_word_counts
SELECT lower(counted.word) AS word, CAST(sum(word_count) AS BIGINT) AS count_estimate
FROM topic_word_counts AS counted
GROUP BY lower(counted.word)
HAVING 1000 * sum(word_count) >= (SELECT sum(word_count) FROM topic_word_counts)
