-- uses: current_cells
SELECT DISTINCT request_id, user_id_str, row_key IS NOT NULL AS found,
    make_timestamp(epoch_us(cell.written_at)) AS written_at, cell_value AS data
FROM contact_requests
LEFT JOIN current_cells AS cell ON row_key = user_id_str AND family = 'cf' AND qualifier = 'data'
