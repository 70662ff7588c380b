WITH grid AS (
    SELECT *, unnest((SELECT list(DISTINCT {genome: genome, hap: hap}) FROM steps WHERE genome != 'ref'), recursive := true)
    FROM site_records
), taken AS (
    SELECT contig, start_pos, genome, hap, if(count(DISTINCT allele) = 1, min(allele), NULL) AS gt
    FROM crossings JOIN alleles USING (contig, start_pos, walk)
    GROUP BY ALL
)
SELECT chrom, pos, genome, hap, ref_allele, alt_alleles, gt FROM grid LEFT JOIN taken USING (contig, start_pos, genome, hap)
