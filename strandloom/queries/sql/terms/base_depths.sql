-- Each sample's depth at each covered base of each node.
SELECT sample_id, node_id, base, count(*) AS depth
FROM (SELECT sample_id, node_id, unnest(range(node_start, node_end)) AS base FROM sound_steps)
GROUP BY ALL
