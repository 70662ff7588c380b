SELECT src, src_rev, dst, dst_rev, count(*) AS n_crossings, count(DISTINCT path) AS n_paths, count(DISTINCT genome) AS n_genomes
FROM path_crossings
GROUP BY ALL
