-- uses: pair_tables
SELECT * EXCLUDE (kind) FROM pair_tables WHERE kind = 'reply'
