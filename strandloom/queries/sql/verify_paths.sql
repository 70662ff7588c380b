WITH compared AS (
    SELECT genome, contig, p.seq AS spelled, a.seq AS assembled,
        [pair[1] != pair[2] FOR pair IN list_zip(string_split(p.seq, ''), string_split(a.seq, ''), true)] AS differs
    FROM (SELECT * FROM path_sequences WHERE hap = 0) p FULL JOIN contigs a USING (genome, contig)
)
SELECT
    genome, contig,
    CASE WHEN assembled IS NULL THEN 'graph_only' WHEN spelled IS NULL THEN 'assembly_only'
         WHEN spelled = assembled THEN 'same' ELSE 'different' END AS status,
    length(spelled) AS path_len, length(assembled) AS assembly_len,
    list_sum(differs::INT[])::BIGINT AS n_mismatches, list_position(differs, true)::BIGINT - 1 AS first_mismatch
FROM compared
