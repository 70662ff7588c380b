SELECT path, step_no, node_id, rev, start_pos, end_pos FROM steps
