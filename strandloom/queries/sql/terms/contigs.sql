-- The whole upper-case sequence of each assembly contig.
SELECT genome, contig, upper(string_agg(seq, '' ORDER BY start_pos)) AS seq FROM assembly_chunks GROUP BY ALL
