WITH first_bases AS (
    SELECT sample_id, read_id, mate, node_id, if(rev, node_end - 1, node_start) AS base
    FROM sound_steps
    WHERE step_start <= walk_start AND walk_start < step_start + node_len
), places AS (
    SELECT sample_id, read_id, mate, path, if(rev, end_pos - 1 - base, start_pos + base) AS pos
    FROM first_bases LEFT JOIN steps USING (node_id)
)
SELECT
    sample_id, read_id, min(abs(a.pos - b.pos)) FILTER (a.path = b.path) AS distance,
    count(DISTINCT a.path) FILTER (a.path = b.path) AS n_paths
FROM places a JOIN places b USING (sample_id, read_id)
WHERE a.mate = 1 AND b.mate = 2
GROUP BY ALL
