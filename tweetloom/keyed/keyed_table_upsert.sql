-- uses: current_cells, keyed_bulk_load
SELECT row_key, family, qualifier, coalesce(loaded.cell_value, held.cell_value) AS cell_value,
    CASE
        WHEN held.cell_value IS NULL THEN 'inserted'
        WHEN loaded.cell_value IS NULL THEN 'kept'
        WHEN loaded.cell_value = held.cell_value THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM current_cells AS held
FULL JOIN keyed_bulk_load AS loaded USING (row_key, family, qualifier)
