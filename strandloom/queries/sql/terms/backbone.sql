-- The reference's steps on nodes that it visits once.
SELECT * FROM steps WHERE genome = 'ref' QUALIFY count(*) OVER (PARTITION BY node_id) = 1
