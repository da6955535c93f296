WITH RECURSIVE worded AS (
    SELECT row_number() OVER () AS row_no, doc_id,
           coalesce(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), []) AS words
    FROM documents
),
shingled AS (
    SELECT row_no, doc_id, list_distinct([
               array_to_string(words[i : i + 4], ' ')
               FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)]) AS shingles
    FROM worded
),
posted AS (SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled),
links AS (
    SELECT a.row_no AS a, b.row_no AS b
    FROM posted AS a JOIN posted AS b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached AS (
    SELECT row_no, doc_id AS other FROM shingled
    UNION SELECT a, other FROM links JOIN reached ON b = row_no
)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM shingled JOIN reached USING (row_no)
GROUP BY row_no, doc_id, n_shingles
