WITH bases AS (
    SELECT sample_id, read_id, mate, contig, s.rev != b.rev AS rev, if(b.rev, end_pos - 1 - base, start_pos + base) AS pos
    FROM (SELECT *, unnest(range(node_start, node_end)) AS base FROM sound_steps) s JOIN backbone b USING (node_id)
), largest AS (
    SELECT sample_id, read_id, mate, contig, rev, min(pos) AS ref_start, max(pos) + 1 AS ref_end, count(*) AS n
    FROM bases
    GROUP BY sample_id, read_id, mate, contig, rev
    QUALIFY row_number() OVER (PARTITION BY sample_id, read_id, mate ORDER BY n DESC, contig, rev) = 1
)
SELECT * EXCLUDE (n), coalesce(n, 0) AS ref_bp
FROM (SELECT DISTINCT sample_id, read_id, mate FROM sound_steps) LEFT JOIN largest USING (sample_id, read_id, mate)
