WITH instances AS (
    SELECT line_no, path, start_pos AS lo, end_pos AS hi, strand = '-' AS rev FROM placed WHERE type = 'gene'
    UNION ALL
    SELECT line_no, path, copy_start, copy_end, (strand = '-') != reversed FROM copies WHERE type = 'gene' AND accepted
), spelled AS (
    SELECT line_no, genome, rev, substr(seq, lo + 1, hi - lo) AS bases FROM instances JOIN path_sequences USING (path)
)
SELECT
    line_no, md5(if(rev, reverse(translate(bases, 'ACGT', 'TGCA')), bases)) AS seq_md5, length(bases) AS length,
    count(*) AS n_instances, list_sort(list(DISTINCT genome)) AS genomes, bool_or(genome = 'ref') AS is_reference
FROM spelled
GROUP BY ALL
