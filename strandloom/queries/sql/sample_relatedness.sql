WITH pairs AS (
    SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, a.dosage AS x, b.dosage AS y
    FROM dosages a JOIN dosages b USING (chrom, pos, ref_allele, alt_allele)
    WHERE a.sample_id < b.sample_id
)
SELECT
    sample_a, sample_b, count(x + y) AS n_variants, count(*) FILTER (x = 1 AND y = 1) AS n_both_het,
    count(*) FILTER (abs(x - y) = 2) AS n_opposite, avg(abs(x - y)) / 2 AS distance,
    (n_both_het - 2 * n_opposite) / nullif(sum((x = 1)::INT + (y = 1)::INT), 0) AS kinship
FROM pairs
GROUP BY sample_a, sample_b
