-- uses: kept_deliveries
SELECT "user".id_str AS user_id_str, "user".screen_name AS screen_name,
    "user".description AS description, id_str AS tweet_id_str, ts, id, true AS is_author
FROM kept_deliveries
UNION ALL
SELECT retweeted_status."user".id_str, retweeted_status."user".screen_name,
    retweeted_status."user".description, retweeted_status.id_str, ts, id, false
FROM kept_deliveries
WHERE retweeted_status."user" IS NOT NULL
