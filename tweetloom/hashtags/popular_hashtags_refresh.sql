-- uses: tag_uses
SELECT CAST(row_number() OVER (ORDER BY author_count DESC, tweet_count DESC, tag) AS INTEGER)
        AS rank,
    *, tag IN (SELECT lower(entry) FROM popular_hashtags) AS listed
FROM (
    SELECT tag, count(DISTINCT user_id_str) AS author_count, count(DISTINCT id) AS tweet_count
    FROM tag_uses
    GROUP BY tag
)
QUALIFY rank <= 100
