-- The first mates with their second mates, and the files that neither of these claims.
WITH fastq AS (
    SELECT path, split_part(path, '/', -1) AS name FROM fastq_files WHERE NOT is_dir AND regexp_full_match(path, '(?s).*\.(fq|fastq)(\.gz)?')
), pairs AS (
    SELECT name[:-15] AS sample_id, fastq.path AS r1, mates.path AS r2, true AS first_mate
    FROM fastq LEFT JOIN fastq_files mates
        ON mates.path = left(fastq.path, -length(name)) || replace(name, '_1_clean.fq.gz', '_2_clean.fq.gz')
    WHERE regexp_full_match(name, '(?s).+_1_clean\.fq\.gz')
)
SELECT * FROM pairs
UNION ALL
SELECT regexp_replace(name, '(\.fq)?(\.clean)?(\.fastq)?(\.fq\.gz)?(\.fastq\.gz)?$', ''), path, NULL, false
FROM fastq ANTI JOIN (SELECT unnest([r1, r2]) AS path FROM pairs) USING (path)
