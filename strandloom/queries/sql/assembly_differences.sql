WITH gaps AS (
    SELECT
        genome, contig, lag(end_pos) OVER along AS lo, start_pos AS hi, ref_contig, rev,
        if(rev, ref_end, lag(ref_end) OVER along) AS ref_lo, if(rev, lag(ref_start) OVER along, ref_start) AS ref_hi,
        lag(ref_contig) OVER along = ref_contig AND lag(rev) OVER along = rev AND ref_lo <= ref_hi AS collinear
    FROM blocks
    WINDOW along AS (PARTITION BY genome, contig ORDER BY start_pos)
), compared AS (
    SELECT gaps.*, substr(own.seq, lo + 1, hi - lo) AS bases, substr(other.seq, ref_lo + 1, ref_hi - ref_lo) AS opposite
    FROM gaps JOIN contigs own USING (genome, contig) JOIN contigs other ON other.genome = 'ref' AND other.contig = ref_contig
), extents AS (
    SELECT genome, contig, seq, coalesce(min(start_pos), length(seq)) AS first_pos, max(end_pos) AS last_pos
    FROM contigs LEFT JOIN blocks USING (genome, contig)
    WHERE genome != 'ref'
    GROUP BY genome, contig, seq
)
SELECT
    genome, contig, lo AS start_pos, hi AS end_pos,
    CASE WHEN opposite = '' THEN 'insertion' WHEN bases = '' THEN 'deletion' ELSE 'substitution' END AS kind,
    bases AS seq, ref_contig, ref_lo AS ref_start, ref_hi AS ref_end
FROM compared
WHERE collinear AND bases != if(rev, reverse(translate(opposite, 'ACGT', 'TGCA')), opposite)
UNION ALL
SELECT genome, contig, lo, hi, 'breakpoint', bases, NULL, NULL, NULL FROM compared WHERE NOT collinear
UNION ALL
SELECT genome, contig, 0, first_pos, 'unaligned', seq[:first_pos], NULL, NULL, NULL FROM extents WHERE first_pos > 0
UNION ALL
SELECT genome, contig, last_pos, length(seq), 'unaligned', seq[last_pos + 1:], NULL, NULL, NULL
FROM extents
WHERE last_pos < length(seq)
