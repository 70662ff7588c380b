WITH exons AS (
    SELECT seqid, strand, path, start_pos, end_pos, unnest(string_split(
        [item[8:] FOR item IN string_split(split_part(line, chr(9), 9), ';') IF starts_with(item, 'Parent=')][1], ',')) AS transcript_id
    FROM placed JOIN gff_lines USING (line_no)
    WHERE type = 'exon' AND strand IN ('+', '-')
), exon_bases AS (
    SELECT *, pos - row_number() OVER (PARTITION BY seqid, strand, transcript_id ORDER BY pos) AS run
    FROM (SELECT DISTINCT seqid, strand, transcript_id, path, unnest(range(start_pos, end_pos)) AS pos FROM exons)
    WHERE transcript_id != ''
), exon_blocks AS (
    SELECT seqid, strand, transcript_id, path, run, min(pos) AS lo, max(pos) + 1 AS hi FROM exon_bases GROUP BY ALL
), cuts AS (
    SELECT node_id AS old_node_id, if(rev, end_pos - border, border - start_pos) AS cut
    FROM (SELECT path, unnest([lo, hi]) AS border FROM exon_blocks) JOIN steps USING (path)
    WHERE start_pos < border AND border < end_pos
    UNION SELECT node_id, 0 FROM graph_nodes
), cut_nodes AS (
    -- A node's first piece keeps its id, and the others are numbered on from the highest.
    SELECT old_node_id, cut::INT AS node_start, length(seq) AS node_len,
        lead(cut, 1, length(seq)) OVER (PARTITION BY old_node_id ORDER BY cut)::INT AS node_end,
        if(cut = 0, old_node_id, max(old_node_id) OVER () + count_if(cut > 0) OVER (ORDER BY old_node_id, cut))::BIGINT AS piece_id
    FROM cuts JOIN graph_nodes ON node_id = old_node_id
), walked AS (
    SELECT seqid, strand, transcript_id, run, cut_nodes.*, rev != (strand = '-') AS turned,
        if(rev, end_pos - node_end, start_pos + node_start) AS pos,
        if(turned, node_end, node_start) AS enters, if(turned, node_start, node_end) AS leaves
    FROM exon_blocks JOIN steps USING (path) JOIN cut_nodes ON old_node_id = node_id
    WHERE start_pos < hi AND lo < end_pos AND lo <= pos AND pos < hi
), linked AS (
    SELECT *, row_number() OVER along - 1 AS step_no, lag(walked) OVER along AS earlier
    FROM walked
    WINDOW along AS (PARTITION BY seqid, strand, transcript_id ORDER BY if(strand = '-', -pos, pos))
), old_edges AS (
    SELECT unnest([(src, src_rev, dst, dst_rev), (dst, NOT dst_rev, src, NOT src_rev)]) AS edge
    FROM (SELECT src, src_rev, dst, dst_rev FROM graph_edges UNION SELECT src, src_rev, dst, dst_rev FROM path_crossings)
)
SELECT seqid, strand, transcript_id, step_no, piece_id AS node_id, turned AS rev, old_node_id, node_start, node_end,
    CASE WHEN step_no = 0 OR earlier.run = run THEN NULL
         WHEN (earlier.old_node_id, earlier.turned, earlier.leaves) = (old_node_id, turned, enters) THEN 'known'
         WHEN earlier.leaves IN (0, earlier.node_len) AND enters IN (0, node_len)
             AND (earlier.old_node_id, earlier.turned, old_node_id, turned) IN (SELECT edge FROM old_edges) THEN 'known'
         ELSE 'new' END AS junction
FROM linked
