-- Every stored sample at every site.
WITH allele_edges AS (
    SELECT contig, start_pos, allele, src, src_rev, dst, dst_rev,
        unnest((SELECT list(DISTINCT sample_id) FROM stored_coverage)) AS sample_id
    FROM (SELECT *, example.path, unnest(range(example.after_step, example.before_step)) AS step_no FROM alleles)
    JOIN path_crossings USING (path, step_no)
), support AS (
    SELECT sample_id, contig, start_pos, allele, min(coalesce(n_reads, 0)) AS n_reads
    FROM allele_edges LEFT JOIN stored_coverage USING (sample_id, src, src_rev, dst, dst_rev)
    GROUP BY ALL
), depths AS (
    SELECT sample_id, contig, start_pos, list(n_reads ORDER BY allele) AS ad, sum(n_reads)::BIGINT AS dp FROM support GROUP BY ALL
), choices AS (
    SELECT *, flatten([[[a, b] FOR a IN range(b + 1)] FOR b IN range(len(ad))]) AS pairs FROM depths
), costed AS (
    SELECT *, [
        -10 * list_sum([ad[i + 1] * log10(0.49 * ((pair[1] = i)::INT + (pair[2] = i)::INT) + 0.02 / len(ad)) FOR i IN range(len(ad))])
        FOR pair IN pairs] AS costs
    FROM choices
), scaled AS (
    SELECT *, if(dp > 0, [floor(cost - list_min(costs) + 0.5)::BIGINT FOR cost IN costs], NULL) AS pl FROM costed
)
SELECT
    sample_id, contig, start_pos, ad, dp, pl,
    if(dp > 0, array_to_string(pairs[list_position(pl, 0)], '/'), './.') AS gt,
    if(dp > 0, least(list_sort(pl)[2], 99), NULL)::INT AS gq
FROM scaled
