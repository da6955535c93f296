-- uses: tag_uses
SELECT CAST(ts AS DATE) AS day, tag, count(DISTINCT user_id_str) AS author_count
FROM tag_uses
WHERE ts IS NOT NULL
GROUP BY ALL
