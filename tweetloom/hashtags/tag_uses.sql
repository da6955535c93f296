-- uses: kept_deliveries
SELECT id, "user".id_str AS user_id_str, ts, received_ts, tag
FROM kept_deliveries, unnest(string_split(lower(hashtags), ',')) AS used(tag)
WHERE tag <> ''
