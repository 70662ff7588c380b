SELECT contig, start_pos, allele, walk, seq, n_crossings, n_haplotypes FROM alleles
