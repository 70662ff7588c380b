WITH kept AS (
    SELECT node_id, node_len::INT AS length, count(*) AS n_visits, count(DISTINCT genome) AS n_genomes
    FROM steps
    WHERE genome IN ('ref', 'aldra', 'dorsk')
    GROUP BY ALL
), ends AS (
    SELECT unnest(list_distinct([src, dst])) AS node_id
    FROM known_edges
    WHERE src IN (SELECT node_id FROM kept) AND dst IN (SELECT node_id FROM kept)
)
SELECT kept.*, count(ends.node_id) AS n_edges FROM kept LEFT JOIN ends USING (node_id) GROUP BY ALL
