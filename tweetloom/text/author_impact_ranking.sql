-- uses: english_tweets
SELECT "user".id AS user_id, count(*) AS tweet_count,
    CAST(coalesce(sum(word_count * audience), 0) AS DOUBLE) AS total_impact,
    row_number() OVER (ORDER BY total_impact DESC, user_id) AS rank,
    first(id ORDER BY impact_score DESC NULLS LAST, id DESC) AS best_tweet_id
FROM english_tweets
GROUP BY user_id
