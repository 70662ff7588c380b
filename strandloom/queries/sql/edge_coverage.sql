SELECT sample_id, src, src_rev, dst, dst_rev, count(*) AS n_reads FROM read_crossings GROUP BY ALL
