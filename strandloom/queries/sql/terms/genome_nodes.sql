-- The nodes that each genome has, and how many genomes have each.
SELECT genome, node_id, node_len, count(*) AS n_visits, (count(*) OVER (PARTITION BY node_id))::INT AS n_sharing
FROM steps
GROUP BY genome, node_id, node_len
