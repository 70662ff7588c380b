-- Every step with the parts of its path's name, its offsets and what it spells.
SELECT
    path, step_no, node_id, rev,
    split_part(path, '#', 1) AS genome,
    split_part(path, '#', 2)::INT AS hap,
    split_part(path, '#', 3) AS contig,
    length(seq) AS node_len,
    (sum(length(seq)) OVER (PARTITION BY path ORDER BY step_no))::BIGINT AS end_pos,
    end_pos - node_len AS start_pos,
    if(rev, reverse(translate(seq, 'ACGT', 'TGCA')), seq) AS spelled,
    if(rev, '<', '>') || node_id AS step_text
FROM graph_steps JOIN graph_nodes USING (node_id)
