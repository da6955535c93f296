-- uses: pair_tweets
SELECT kind, uid, cid, CAST((place + 99) // 100 AS INTEGER) AS page_no,
    min(ts) AS first_ts, max(ts) AS last_ts,
    list(content ORDER BY place) AS texts, list(hashtags ORDER BY place) AS hashtags
FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, uid, cid ORDER BY ts NULLS FIRST, id) AS place
    FROM pair_tweets
)
GROUP BY ALL
