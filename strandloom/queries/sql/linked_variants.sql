WITH alone AS (
    SELECT * FROM dosages QUALIFY count(*) OVER (PARTITION BY sample_id, chrom, pos) = 1 AND dosage IS NOT NULL
), moments AS (
    SELECT
        chrom, a.pos AS pos_a, b.pos AS pos_b, count(*) AS n,
        n * sum(a.dosage * b.dosage) - sum(a.dosage) * sum(b.dosage) AS covariance,
        (n * sum(a.dosage * a.dosage) - sum(a.dosage) * sum(a.dosage))
            * (n * sum(b.dosage * b.dosage) - sum(b.dosage) * sum(b.dosage)) AS variances
    FROM alone a JOIN alone b USING (sample_id, chrom)
    WHERE b.pos - a.pos BETWEEN 1 AND 10000
    GROUP BY chrom, a.pos, b.pos
)
SELECT chrom, pos_a, pos_b, n AS n_samples, covariance * covariance / variances AS r2
FROM moments
WHERE variances > 0 AND 5 * covariance * covariance >= 4 * variances
