SELECT
    line_no, id AS feature_id, strand, string_agg(step_text, '' ORDER BY step_no) AS walk, sum(node_len)::BIGINT AS walk_len,
    min(ref_start) - min(p.start_pos) AS walk_start, max(ref_end) - min(p.start_pos) AS walk_end
FROM pieces p JOIN placed USING (line_no)
GROUP BY ALL
