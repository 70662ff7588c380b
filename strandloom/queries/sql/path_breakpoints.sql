SELECT
    path, a.step_no, a.end_pos AS pos, kind, a.node_id AS from_node, b.node_id AS to_node,
    a.contig AS from_contig, b.contig AS to_contig
FROM backbone_hops
WHERE kind != 'collinear'
