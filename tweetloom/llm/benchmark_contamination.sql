WITH texts AS (
    SELECT row_number() OVER () AS row_no, id, is_item,
           coalesce(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0),
runs AS (
    SELECT row_no, id, is_item, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM texts, widths WHERE NOT is_item OR width = least(len(words), 10)
),
hits AS (
    SELECT own.row_no, item.id::VARCHAR AS item_id, unnest(range(own.place, own.place + own.width)) AS place
    FROM runs AS own JOIN runs AS item USING (run) WHERE item.is_item AND NOT own.is_item
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT hits.place) AS n_hit,
       count(DISTINCT hits.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated, n_hit - count(DISTINCT earlier.place) AS n_spans
FROM texts LEFT JOIN hits USING (row_no)
LEFT JOIN (SELECT DISTINCT row_no, place FROM hits) AS earlier
    ON earlier.row_no = hits.row_no AND earlier.place = hits.place - 1
WHERE NOT is_item
GROUP BY texts.row_no, id, n_words
