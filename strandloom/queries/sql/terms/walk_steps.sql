-- The steps of each distinct alignment, with their offsets on its walk.
WITH unnested AS (
    SELECT * EXCLUDE (walk), unnest(walk) AS step, generate_subscripts(walk, 1) AS step_no
    FROM (SELECT DISTINCT * FROM alignments)
)
SELECT
    unnested.* EXCLUDE (step), step.node_id, step.rev, length(seq) AS node_len,
    (sum(length(seq)) OVER along - length(seq))::BIGINT AS step_start, lead(step) OVER along AS next_step
FROM unnested LEFT JOIN graph_nodes ON graph_nodes.node_id = step.node_id
WINDOW along AS (PARTITION BY sample_id, read_id, mate ORDER BY step_no)
