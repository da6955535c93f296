SELECT *, string_split(regexp_replace(line, '(<SEP>)+$', ''), '<SEP>') AS fields,
    CASE
        WHEN len(fields) < 2 THEN 'too_few_fields'
        WHEN len(fields) > 2 THEN 'too_many_fields'
        WHEN length(fields[1]) < 2 THEN 'empty_key'
    END AS reason
FROM load_lines
