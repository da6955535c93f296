-- uses: english_tweets
SELECT id, word_count, impact_score FROM english_tweets
