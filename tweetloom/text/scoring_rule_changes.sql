-- uses: text_scores, text_scores_fixed
SELECT id, fixed.id IS NULL AS dropped,
    classic.impact_score AS classic_score, fixed.impact_score AS fixed_score,
    classic.censored AS classic_text, fixed.censored AS fixed_text
FROM text_scores AS classic
LEFT JOIN text_scores_fixed AS fixed USING (id)
WHERE classic_score IS DISTINCT FROM fixed_score OR classic_text IS DISTINCT FROM fixed_text
