WITH novel AS (
    SELECT *, step_no - row_number() OVER (PARTITION BY path ORDER BY step_no) AS run
    FROM steps
    WHERE node_id NOT IN (SELECT node_id FROM steps WHERE genome = 'ref')
), segments AS (
    SELECT
        path, genome, min(start_pos) AS start_pos, max(end_pos) AS end_pos, min(step_no) AS first_step,
        max(step_no) AS last_step, string_agg(spelled, '' ORDER BY step_no) AS seq
    FROM novel
    GROUP BY path, genome, run
)
SELECT
    s.path, start_pos, end_pos, seq, b.node_id AS before_node, a.node_id AS after_node,
    count(DISTINCT genome) OVER (PARTITION BY least(seq, reverse(translate(seq, 'ACGT', 'TGCA')))) AS n_genomes
FROM segments s
LEFT JOIN graph_steps b ON b.path = s.path AND b.step_no = first_step - 1
LEFT JOIN graph_steps a ON a.path = s.path AND a.step_no = last_step + 1
WHERE length(seq) >= 50
