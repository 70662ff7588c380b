WITH edges AS (
    SELECT *, if(src_rev, '<', '>') || src || if(dst_rev, '<', '>') || dst AS item
    FROM (SELECT *, count(*) AS n_rows FROM listed_edges GROUP BY ALL)
    FULL JOIN (SELECT src, src_rev, dst, dst_rev, count(*) AS n_crossings FROM path_crossings GROUP BY ALL)
        USING (src, src_rev, dst, dst_rev)
    LEFT JOIN (SELECT *, true AS known FROM known_edges) USING (src, src_rev, dst, dst_rev)
)
SELECT 'dangling_edge' AS problem, item, n_rows AS n FROM edges WHERE n_rows > 0 AND known IS NULL
UNION ALL SELECT 'repeated_edge', item, n_rows FROM edges WHERE n_rows > 1
UNION ALL SELECT 'unused_edge', item, n_rows FROM edges WHERE known AND n_crossings IS NULL
UNION ALL SELECT 'missing_edge', item, n_crossings FROM edges WHERE n_rows IS NULL
UNION ALL SELECT 'unused_node', node_id::VARCHAR, length(seq) FROM graph_nodes ANTI JOIN graph_steps USING (node_id)
