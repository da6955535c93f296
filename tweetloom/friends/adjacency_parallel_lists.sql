-- uses: pair_tables
SELECT owner AS uid,
    list(contact ORDER BY contact) AS cids,
    list(total ORDER BY contact) AS counts,
    list(reply ORDER BY contact) AS replies,
    list(retweet ORDER BY contact) AS retweets
FROM (
    SELECT unnest([uid, cid]) AS owner, unnest([cid, uid]) AS contact,
        CAST(sum(count) AS BIGINT) AS total,
        any_value(tweet) FILTER (kind = 'reply') AS reply,
        any_value(tweet) FILTER (kind = 'retweet') AS retweet
    FROM pair_tables
    GROUP BY uid, cid
)
GROUP BY owner
