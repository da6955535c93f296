-- uses: users_table
SELECT * FROM users_table WHERE user_id_str IS NOT NULL
