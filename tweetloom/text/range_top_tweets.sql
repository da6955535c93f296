-- uses: tweets_in_range, censor_text
SELECT request_id,
    CAST(row_number() OVER (
        PARTITION BY request_id ORDER BY impact_score DESC, id DESC
    ) AS INTEGER) AS rank,
    id, impact_score, censored
FROM tweets_in_range
JOIN censor_text USING (id)
WHERE impact_score IS NOT NULL
QUALIFY rank <= 10
