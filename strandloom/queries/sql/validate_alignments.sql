WITH classified AS (
    SELECT *, CASE
        WHEN walk IS NULL THEN 'unmapped'
        WHEN known IS NOT true THEN 'bad_walk'
        WHEN sound IS NULL THEN 'bad_range'
        WHEN unlisted THEN 'off_graph'
        ELSE 'ok' END AS status
    FROM alignments
    NATURAL LEFT JOIN (
        SELECT sample_id, read_id, mate, bool_and(node_len IS NOT NULL AND rev IS NOT NULL) AS known FROM walk_steps GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT DISTINCT sample_id, read_id, mate, true AS sound FROM sound_steps)
    NATURAL LEFT JOIN (
        SELECT DISTINCT sample_id, read_id, mate, true AS unlisted
        FROM read_crossings ANTI JOIN listed_edges USING (src, src_rev, dst, dst_rev))
)
SELECT sample_id, status, count(*) AS n_rows, count(DISTINCT (read_id, mate)) AS n_reads FROM classified GROUP BY ALL
