SELECT 'H' AS kind, concat_ws(chr(9), 'H', 'VN:Z:1.1') AS line
UNION ALL
SELECT 'S', concat_ws(chr(9), 'S', node_id, seq) FROM graph_nodes
UNION ALL
SELECT 'L', concat_ws(chr(9), 'L', src, if(src_rev, '-', '+'), dst, if(dst_rev, '-', '+'), '0M') FROM known_edges
UNION ALL
SELECT 'W', concat_ws(chr(9), 'W', genome, hap, contig, 0, max(end_pos), string_agg(step_text, '' ORDER BY step_no))
FROM steps
GROUP BY genome, hap, contig
