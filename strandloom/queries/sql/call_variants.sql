SELECT sample_id, chrom, pos, ref_allele, alt_alleles, gt, dp, ad, gq, pl[1] AS qual
FROM genotypes JOIN site_records USING (contig, start_pos)
WHERE dp > 0 AND gt != '0/0'
