SELECT * FROM stored_cells
QUALIFY written_at = max(written_at) OVER (PARTITION BY row_key, family, qualifier)
