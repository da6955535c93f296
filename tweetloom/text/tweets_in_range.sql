-- uses: english_tweets
SELECT request_id, id, impact_score, count(*) OVER (PARTITION BY request_id) AS tweets
FROM range_requests
JOIN english_tweets
    ON epochtime BETWEEN time_start AND time_end AND "user".id BETWEEN uid_start AND uid_end
