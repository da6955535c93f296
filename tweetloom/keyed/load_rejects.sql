-- uses: split_lines
SELECT line_no, file_name, line, reason FROM split_lines WHERE reason IS NOT NULL
