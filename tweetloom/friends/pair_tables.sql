-- uses: pair_tweets
SELECT kind, uid, cid, count(*) AS count,
    unnest(first(
        {'tweet': content, 'ts_tw': ts, 'tweet_id': id}
        ORDER BY ts DESC NULLS LAST, TRY_CAST(id_str AS BIGINT) DESC NULLS LAST, id DESC
    )),
    string_agg(content, ':::' ORDER BY ts NULLS FIRST, id) AS tw_list,
    string_agg(hashtags, ':::' ORDER BY ts NULLS FIRST, id) AS ht_list
FROM pair_tweets
GROUP BY kind, uid, cid
