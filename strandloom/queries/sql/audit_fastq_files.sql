WITH roles AS (
    SELECT r1 AS path, if(first_mate, 'first_mate', 'single') AS role, sample_id FROM sample_candidates
    UNION ALL
    SELECT path, 'second_mate', min(sample_id) FROM sample_candidates JOIN fastq_files ON r2 = path WHERE NOT is_dir GROUP BY path
)
SELECT roles.*, path IN (SELECT unnest([r1, coalesce(r2, r1)]) FROM found_samples) AS selected, r1 AS winner
FROM roles JOIN found_samples USING (sample_id)
