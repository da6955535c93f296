-- uses: kept_deliveries
SELECT id, id_str, "user".id AS user_id, "user".id_str AS user_id_str, text AS content, hashtags,
    in_reply_to_user_id AS replier_user_id, in_reply_to_user_id_str AS replier_id_str,
    retweeted_status, retweeted_status.id_str AS retweet_id_str,
    retweeted_status."user".id_str AS org_auth_str, ts AS created_at
FROM kept_deliveries
