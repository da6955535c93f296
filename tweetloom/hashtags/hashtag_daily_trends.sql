-- uses: daily_tag_authors
SELECT day,
    CAST(row_number() OVER (
        PARTITION BY day ORDER BY author_count - previous_count DESC, tag
    ) AS INTEGER) AS rank,
    tag, author_count, previous_count
FROM (
    SELECT today.*, coalesce(yesterday.author_count, 0) AS previous_count
    FROM daily_tag_authors AS today
    LEFT JOIN daily_tag_authors AS yesterday
        ON yesterday.tag = today.tag AND yesterday.day = today.day - 1
)
WHERE author_count > previous_count
QUALIFY rank <= 10
