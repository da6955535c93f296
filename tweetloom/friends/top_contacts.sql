-- uses: pair_scores, users_table
SELECT owner AS uid,
    CAST(row_number() OVER (PARTITION BY owner ORDER BY score DESC, contact) AS INTEGER) AS rank,
    contact AS cid, score, screen_name, description, abs_latest
FROM (
    SELECT unnest([uid, cid]) AS owner, unnest([cid, uid]) AS contact,
        intscore * hscore AS score, abs_latest
    FROM pair_scores
    WHERE uid <> cid
)
LEFT JOIN users_table ON user_id_str = contact
QUALIFY rank <= 10
