-- The rows of the edge table in canonical form.
SELECT unnest(least(
    {src: src, src_rev: src_rev, dst: dst, dst_rev: dst_rev},
    {src: dst, src_rev: NOT dst_rev, dst: src, dst_rev: NOT src_rev}))
FROM graph_edges
