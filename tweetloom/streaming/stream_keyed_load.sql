-- uses: split_lines
SELECT substr(fields[1], 2) AS row_key, arg_max(left(fields[2], -1), put.line_no) AS cell_value,
    max(put.line_no) AS line_no, count(*) AS put_count
FROM split_lines AS put
WHERE reason IS NULL
GROUP BY row_key
