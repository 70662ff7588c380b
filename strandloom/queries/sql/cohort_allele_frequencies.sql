SELECT
    chrom, pos, ref_allele, alt_allele, count(dosage) AS n_called, count(*) FILTER (dosage = 1) AS n_het,
    count(*) FILTER (dosage = 2) AS n_hom, avg(dosage) / 2 AS frequency,
    n_het / nullif(2 * frequency * (1 - frequency) * n_called, 0) AS het_ratio
FROM dosages
GROUP BY chrom, pos, ref_allele, alt_allele
