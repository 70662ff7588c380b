SELECT sample_id, node_id, min(base)::INT AS start_pos, (max(base) + 1)::INT AS end_pos, depth
FROM (SELECT *, base - row_number() OVER (PARTITION BY sample_id, node_id, depth ORDER BY base) AS run FROM base_depths)
GROUP BY sample_id, node_id, depth, run
