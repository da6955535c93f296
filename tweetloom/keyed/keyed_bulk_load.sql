-- uses: split_lines
SELECT substr(fields[1], 2) AS row_key, 'cf' AS family, 'data' AS qualifier,
    arg_max(left(fields[2], -1), line_no) AS cell_value
FROM split_lines
WHERE reason IS NULL
GROUP BY row_key
