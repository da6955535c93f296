-- uses: english_tweets
WITH placed AS (
    SELECT id, lower(unnest(topic_words)) AS word, generate_subscripts(topic_words, 1) AS place
    FROM english_tweets
), met AS (
    SELECT a.word, b.word AS related, count(*) AS pair_count,
        sum(count(*)) OVER (PARTITION BY a.word) * sum(count(*)) OVER (PARTITION BY b.word)
            / sum(count(*)) OVER () AS expected
    FROM placed AS a
    JOIN placed AS b ON a.id = b.id AND abs(a.place - b.place) <= 4 AND a.word <> b.word
    GROUP BY a.word, b.word
)
SELECT word,
    CAST(row_number() OVER (PARTITION BY word ORDER BY strength DESC, related) AS INTEGER) AS rank,
    related, pair_count, strength
FROM (
    SELECT *, round(pair_count * ln(pair_count / expected) - pair_count + expected, 6) AS strength
    FROM met
    WHERE pair_count > expected
)
QUALIFY rank <= 10
