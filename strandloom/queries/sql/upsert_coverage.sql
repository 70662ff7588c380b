SELECT *, 'kept' AS origin FROM stored_coverage ANTI JOIN read_crossings USING (sample_id)
UNION ALL
SELECT *, if(sample_id IN (SELECT sample_id FROM stored_coverage), 'replaced', 'added')
FROM (SELECT sample_id, src, src_rev, dst, dst_rev, count(*) FROM read_crossings GROUP BY ALL)
