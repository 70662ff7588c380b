WITH grid AS (
    SELECT line_no, id AS gene_id, unnest((SELECT list(DISTINCT genome) FROM steps)) AS genome FROM placed WHERE type = 'gene'
)
SELECT
    line_no, genome, gene_id, (genome = 'ref' OR accepted IS NOT NULL)::INT AS present,
    (sum(present) OVER (PARTITION BY line_no))::INT AS n_present
FROM grid LEFT JOIN (SELECT DISTINCT line_no, genome, accepted FROM copies WHERE accepted) USING (line_no, genome)
