-- The steps of the sound alignments, with the range of the stored node that each covers.
SELECT *,
    least(greatest(walk_start - step_start, 0), node_len) AS lo, least(greatest(walk_end - step_start, 0), node_len) AS hi,
    if(rev, node_len - hi, lo) AS node_start, node_start + hi - lo AS node_end
FROM walk_steps
WINDOW whole AS (PARTITION BY sample_id, read_id, mate)
QUALIFY bool_and(node_len IS NOT NULL AND rev IS NOT NULL) OVER whole
    AND 0 <= walk_start AND walk_start < walk_end AND walk_end <= sum(node_len) OVER whole
