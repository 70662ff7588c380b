WITH gaps AS (
    SELECT
        line_no, path, copy_no, reversed, lag(hit_end) OVER along AS target_start, hit_start AS target_end,
        if(reversed, ref_end, lag(ref_end) OVER along) AS lo, if(reversed, lag(ref_start) OVER along, ref_start) AS hi
    FROM hits
    WINDOW along AS (PARTITION BY line_no, path, copy_no ORDER BY hit_start)
    QUALIFY lo < hi OR target_start < target_end
), compared AS (
    SELECT
        gaps.*, substr(s.seq, lo + 1, hi - lo) AS source_seq, substr(t.seq, target_start + 1, target_end - target_start) AS bases,
        if(reversed, reverse(translate(bases, 'ACGT', 'TGCA')), bases) AS target_seq
    FROM gaps JOIN placed f USING (line_no) JOIN path_sequences s ON s.path = f.path JOIN path_sequences t ON t.path = gaps.path
)
SELECT
    line_no, path, copy_no, lo AS ref_start, hi AS ref_end,
    CASE WHEN source_seq = '' THEN 'insertion' WHEN target_seq = '' THEN 'deletion' ELSE 'substitution' END AS kind,
    source_seq, target_seq
FROM compared
WHERE source_seq != target_seq
UNION ALL SELECT line_no, path, copy_no, start_pos, ref_start, 'deletion', NULL, NULL FROM copies WHERE start_pos < ref_start
UNION ALL SELECT line_no, path, copy_no, ref_end, end_pos, 'deletion', NULL, NULL FROM copies WHERE ref_end < end_pos
