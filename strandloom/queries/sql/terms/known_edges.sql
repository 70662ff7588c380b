-- The distinct canonical edges whose two nodes exist.
SELECT DISTINCT *
FROM listed_edges
WHERE src IN (SELECT node_id FROM graph_nodes) AND dst IN (SELECT node_id FROM graph_nodes)
