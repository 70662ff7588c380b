SELECT
    (SELECT count(*) FROM graph_nodes) AS n_nodes,
    (SELECT count(*) FROM known_edges) AS n_edges,
    (SELECT count(*) FROM known_edges WHERE src = dst) AS n_self_loops,
    (SELECT coalesce(sum(length(seq)), 0)::BIGINT FROM graph_nodes) AS total_bp,
    count(DISTINCT path) AS n_paths,
    count(DISTINCT genome) AS n_genomes
FROM steps
