-- uses: split_lines
SELECT substr(fields[1], 2) AS row_key, 'cf' AS family, qualifier,
    arg_max(left(fields[place], -1), line_no) AS cell_value
FROM split_lines
JOIN (VALUES (2, 'data'), (3, 'note')) AS header(place, qualifier) ON place <= len(fields)
WHERE len(fields) <= 3 AND length(fields[1]) >= 2 AND NOT list_contains(fields, '')
GROUP BY row_key, qualifier
