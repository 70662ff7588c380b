WITH positions AS (
    SELECT DISTINCT chrom, pos FROM current_calls
), lifted AS (
    SELECT
        chrom, pos, t.path, if(t.rev = s.rev, t.start_pos + pos - s.start_pos, t.end_pos + 1 - (pos - s.start_pos)) AS target_pos,
        t.rev != s.rev AS rev
    FROM positions
    JOIN steps s ON s.path = 'ref#0#' || chrom AND s.start_pos < pos AND pos <= s.end_pos
    JOIN steps t ON t.node_id = s.node_id AND t.genome != 'ref'
)
SELECT * FROM positions LEFT JOIN lifted USING (chrom, pos)
