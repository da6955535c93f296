WITH numbered AS (SELECT *, row_number() OVER () AS row_no, string_split(text, chr(10)) AS parts FROM documents),
lines AS (
    SELECT row_no, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no,
           trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM numbered
),
judged AS (
    SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 5 AS removed
    FROM lines
)
SELECT doc_id,
       CASE WHEN numbered.text IS NOT NULL
            THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), '') END AS text,
       count(line)::INTEGER AS n_lines, (count(*) FILTER (removed))::INTEGER AS n_removed
FROM numbered LEFT JOIN judged USING (row_no)
GROUP BY row_no, doc_id, numbered.text
