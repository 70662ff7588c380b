-- The numbered alleles of the sites that have several, each with one crossing as an example.
SELECT
    contig, start_pos,
    (row_number() OVER (PARTITION BY contig, start_pos ORDER BY bool_or(genome = 'ref') DESC, length(seq), seq, walk) - 1)::INT AS allele,
    walk, seq, count(*) AS n_crossings, count(DISTINCT (genome, hap)) AS n_haplotypes,
    list_sort(list(DISTINCT genome)) AS carriers,
    min({path: path, after_step: after_step, before_step: before_step}) AS example
FROM crossings
GROUP BY contig, start_pos, walk, seq
QUALIFY count(*) OVER (PARTITION BY contig, start_pos) > 1
