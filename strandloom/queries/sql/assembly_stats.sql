WITH ranked AS (
    SELECT
        genome, length(seq) AS bp, length(regexp_replace(seq, '[ACGT]', '', 'g')) AS ambiguous,
        length(regexp_replace(seq, '[^GC]', '', 'g')) AS gc,
        2 * (sum(bp) OVER (PARTITION BY genome ORDER BY bp DESC, contig) - bp) < sum(bp) OVER (PARTITION BY genome) AS needed
    FROM contigs
)
SELECT
    genome, count(*) AS n_contigs, sum(bp)::BIGINT AS total_bp, max(bp) AS longest, min(bp) FILTER (needed) AS n50,
    count(*) FILTER (needed) AS l50, sum(ambiguous)::BIGINT AS n_ambiguous, sum(gc) / nullif(sum(bp - ambiguous), 0) AS gc_fraction
FROM ranked
GROUP BY ALL
