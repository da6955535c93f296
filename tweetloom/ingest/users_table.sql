-- uses: user_sightings
SELECT user_id_str, screen_name, description, tweet_id_str, ts
FROM user_sightings
QUALIFY row_number() OVER (
    PARTITION BY user_id_str ORDER BY ts DESC NULLS LAST, id DESC, is_author DESC
) = 1
