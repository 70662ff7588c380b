-- Maximal runs of anchors, trimmed against the run before.
WITH runs AS (
    SELECT *, if(rev, ref_pos + pos, ref_pos - pos) AS diagonal,
        pos - row_number() OVER (PARTITION BY genome, contig, ref_contig, rev, diagonal ORDER BY pos) AS run
    FROM anchors
), whole AS (
    SELECT genome, contig, ref_contig, rev, min(pos) AS lo, max(pos) + 31 AS hi, min(ref_pos) AS ref_lo, max(ref_pos) + 31 AS ref_hi
    FROM runs
    GROUP BY genome, contig, ref_contig, rev, diagonal, run
), compared AS (
    SELECT *,
        greatest(lag(hi) OVER along - lo, 0) AS a,
        if(lag(ref_contig) OVER along = ref_contig AND lag(rev) OVER along = rev,
            if(rev, ref_hi - lag(ref_lo) OVER along, lag(ref_hi) OVER along - ref_lo), 0) AS r,
        if(r > a AND r < hi - lo, r, a) AS cut
    FROM whole
    WINDOW along AS (PARTITION BY genome, contig ORDER BY lo)
)
SELECT
    genome, contig, lo + cut AS start_pos, hi AS end_pos,
    ref_contig, ref_lo + if(rev, 0, cut) AS ref_start, ref_hi - if(rev, cut, 0) AS ref_end, rev
FROM compared
