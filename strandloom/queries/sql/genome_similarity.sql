WITH sizes AS (
    SELECT genome, sum(node_len) AS bp FROM genome_nodes GROUP BY ALL
), shared AS (
    SELECT a.genome AS one, b.genome AS other, sum(a.node_len) AS bp FROM genome_nodes a JOIN genome_nodes b USING (node_id) GROUP BY ALL
)
SELECT
    a.genome AS genome_a, b.genome AS genome_b, coalesce(shared.bp, 0)::BIGINT AS shared_bp,
    (a.bp + b.bp - shared_bp)::BIGINT AS union_bp, shared_bp / union_bp AS jaccard
FROM sizes a JOIN sizes b ON a.genome < b.genome LEFT JOIN shared ON one = a.genome AND other = b.genome
