SELECT
    genome, n_sharing,
    CASE n_sharing WHEN (SELECT count(DISTINCT genome) FROM steps) THEN 'core' WHEN 1 THEN 'private' ELSE 'shell' END AS category,
    count(*) AS n_nodes, sum(node_len)::BIGINT AS node_bp, sum(node_len * n_visits)::BIGINT AS path_bp
FROM genome_nodes
GROUP BY genome, n_sharing
