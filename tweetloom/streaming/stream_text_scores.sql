-- uses: text_scores
SELECT id, epochtime, censored, impact_score FROM text_scores
