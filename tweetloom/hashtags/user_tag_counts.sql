-- uses: tag_uses
SELECT user_id_str, tag, count(*) AS uses
FROM tag_uses
WHERE tag NOT IN (SELECT lower(entry) FROM popular_hashtags)
GROUP BY user_id_str, tag
