SELECT
    sample_id, node_id, sum(hi - lo)::BIGINT AS bases, sum(if(mapq >= 20, hi - lo, 0))::BIGINT AS bases_q20,
    bases / node_len AS mean_depth
FROM sound_steps
WHERE lo < hi
GROUP BY sample_id, node_id, node_len
