-- The canonical edge between each step and the next.
SELECT a.path, a.genome, a.step_no, unnest(least(
    {src: a.node_id, src_rev: a.rev, dst: b.node_id, dst_rev: b.rev},
    {src: b.node_id, src_rev: NOT b.rev, dst: a.node_id, dst_rev: NOT a.rev}))
FROM steps a JOIN steps b ON a.path = b.path AND b.step_no = a.step_no + 1
