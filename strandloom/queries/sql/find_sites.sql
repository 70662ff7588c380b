SELECT contig, start_pos, end_pos, left_node, right_node, n_excursions FROM sites
