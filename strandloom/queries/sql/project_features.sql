SELECT line_no, (row_number() OVER (PARTITION BY line_no ORDER BY step_no))::INT AS piece_no, node_id, rev, node_start, node_end
FROM pieces
