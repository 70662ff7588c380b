-- Every cohort sample at every variant; null where its genotype is missing.
WITH variants AS (
    SELECT DISTINCT chrom, pos, ref_allele, unnest(allele_list[2:]) AS alt_allele FROM current_calls
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT sample_id) FROM vcf_records)) AS sample_id FROM variants
)
SELECT grid.*, if(missing, NULL, coalesce(len([e FOR e IN entries IF e > 0 AND allele_list[e + 1] = alt_allele]), 0)) AS dosage
FROM grid LEFT JOIN current_calls USING (sample_id, chrom, pos, ref_allele)
