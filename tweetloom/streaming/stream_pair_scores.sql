-- uses: pair_scores
SELECT * EXCLUDE (hscore) FROM pair_scores
