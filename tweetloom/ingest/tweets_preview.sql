-- uses: tweets_table
SELECT CAST(row_number() OVER (ORDER BY created_at NULLS LAST, id) AS INTEGER) AS row_no,
    id, user_id_str, created_at, content
FROM tweets_table
QUALIFY row_no <= 20
