SELECT
    path, genome, hap, contig, count(*) AS n_steps, count(*) FILTER (rev) AS n_reversed,
    count(DISTINCT node_id) AS n_nodes, max(end_pos) AS length
FROM steps
GROUP BY ALL
