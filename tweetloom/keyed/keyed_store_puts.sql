-- uses: keyed_load_wide
SELECT row_key, 'ft' AS table_name, family, list(qualifier ORDER BY qualifier) AS qualifiers,
    list(cell_value ORDER BY qualifier) AS cell_values,
    CAST(sum(strlen(cell_value)) AS BIGINT) AS value_bytes
FROM keyed_load_wide
GROUP BY row_key, family
