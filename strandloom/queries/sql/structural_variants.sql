SELECT
    contig, start_pos, allele, end_pos, if(length(seq) > end_pos - start_pos, 'insertion', 'deletion') AS kind,
    length(seq) - (end_pos - start_pos) AS length_change, carriers,
    (SELECT count(*) FROM placed g
     WHERE type = 'gene' AND seqid = s.contig AND g.start_pos < s.end_pos AND g.end_pos > s.start_pos) AS n_genes
FROM sites s JOIN alleles USING (contig, start_pos)
WHERE abs(length_change) >= 50
