WITH loci AS (
    SELECT chrom, pos, ref_allele, list(alt ORDER BY length(alt), alt) AS merged
    FROM (SELECT DISTINCT chrom, pos, ref_allele, unnest(allele_list[2:]) AS alt FROM current_calls)
    GROUP BY ALL
), renumbered AS (
    SELECT *, [coalesce(if(e = 0, 0, list_position(merged, allele_list[e + 1]))::VARCHAR, '.') FOR e IN entries] AS numbers
    FROM (SELECT *, unnest((SELECT list(DISTINCT sample_id) FROM vcf_records)) AS sample_id FROM loci)
    LEFT JOIN current_calls USING (sample_id, chrom, pos, ref_allele)
)
SELECT
    chrom, pos, ref_allele, array_to_string(merged, ',') AS alt_alleles,
    list(coalesce(numbers[1] || regexp_extract(gt, '[/|]') || numbers[2], './.') ORDER BY sample_id) AS genotypes,
    count(gt) AS n_records
FROM renumbered
GROUP BY chrom, pos, ref_allele, merged
