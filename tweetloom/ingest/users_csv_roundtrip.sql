-- uses: users_table
SELECT user_id_str AS _c0, screen_name AS _c1, description AS _c2, tweet_id_str AS _c3,
    strftime(ts, '%Y-%m-%d %H:%M:%S') AS _c4
FROM users_table
