WITH variant_calls AS (
    SELECT *, pos + length(ref_allele) - 1 AS last_pos,
        list_bool_or([(length(allele_list[e + 1]) - length(ref_allele)) % 3 != 0 FOR e IN entries]) AS shifts
    FROM current_calls
    WHERE NOT missing AND list_max(entries) > 0
), touched AS (
    SELECT *, bool_or(type = 'CDS') OVER (PARTITION BY sample_id, chrom, pos) AS coding
    FROM variant_calls JOIN features ON chrom = seqid AND start_pos < last_pos AND pos <= end_pos
)
SELECT
    sample_id, line_no, count(*) AS n_calls, count(*) FILTER (entries[1] = entries[2]) AS n_homozygous,
    count(*) FILTER (coding) AS n_coding, count(*) FILTER (coding AND shifts) AS n_frameshift
FROM touched
WHERE type = 'gene'
GROUP BY ALL
