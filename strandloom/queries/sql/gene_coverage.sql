WITH bases AS (
    SELECT line_no, node_id, unnest(range(node_start, node_end)) AS base FROM pieces JOIN placed USING (line_no) WHERE type = 'gene'
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT sample_id) FROM alignments)) AS sample_id FROM bases
)
SELECT
    sample_id, line_no, count(*) AS gene_bp, count(depth) AS covered_bp, avg(coalesce(depth, 0)) AS mean_depth,
    5 * covered_bp >= 4 * gene_bp AS present
FROM grid LEFT JOIN base_depths USING (sample_id, node_id, base)
GROUP BY sample_id, line_no
