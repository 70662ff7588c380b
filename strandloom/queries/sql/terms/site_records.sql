-- Each site as VCF fields.
WITH listed AS (
    SELECT contig, start_pos, list(seq ORDER BY allele) AS seqs,
        if(count(DISTINCT length(seq)) = 1, '', min(base_before)) AS padding
    FROM alleles JOIN sites USING (contig, start_pos)
    GROUP BY ALL
)
SELECT
    contig, start_pos, contig AS chrom, start_pos + 1 - length(padding) AS pos, padding || seqs[1] AS ref_allele,
    array_to_string([padding || seq FOR seq IN seqs[2:]], ',') AS alt_alleles
FROM listed
