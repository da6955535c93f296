-- uses: pair_scores
SELECT request_id,
    CAST(row_number() OVER (
        PARTITION BY request_id ORDER BY phrase_hits + hashtag_hits DESC, score DESC, contact
    ) AS INTEGER) AS rank,
    contact AS cid, phrase_hits, hashtag_hits, score
FROM (
    SELECT request_id, if(user_id_str = uid, cid, uid) AS contact, intscore * hscore AS score,
        count(DISTINCT id) FILTER (phrase <> '' AND contains(content, phrase)) AS phrase_hits,
        count(DISTINCT id) FILTER (
            hashtag <> '' AND list_contains(string_split(lower(hashtags), ','), lower(hashtag))
        ) AS hashtag_hits
    FROM pair_tweets
    JOIN pair_scores USING (uid, cid)
    JOIN contact_requests AS request
        ON user_id_str IN (uid, cid) AND request.kind IN (pair_tweets.kind, 'both')
    WHERE uid <> cid
    GROUP BY ALL
)
QUALIFY rank <= 10
