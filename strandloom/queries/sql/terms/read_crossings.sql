-- The canonical edge between each step of a sound alignment and the next.
SELECT sample_id, read_id, mate, unnest(least(
    {src: node_id, src_rev: rev, dst: next_step.node_id, dst_rev: next_step.rev},
    {src: next_step.node_id, src_rev: NOT next_step.rev, dst: node_id, dst_rev: NOT rev}))
FROM sound_steps
WHERE next_step IS NOT NULL
