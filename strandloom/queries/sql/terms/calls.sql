-- The distinct VCF records, with their alleles and genotype entries as lists.
SELECT DISTINCT *,
    [ref_allele] || string_split(alt_alleles, ',') AS allele_list,
    [try_cast(entry AS INT) FOR entry IN regexp_split_to_array(gt, '[/|]')] AS entries,
    contains(gt, '.') AS missing
FROM vcf_records
