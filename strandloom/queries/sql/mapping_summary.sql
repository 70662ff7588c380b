SELECT
    sample_id, count(*) AS n_reads, count(sound) AS n_mapped, count(sound) FILTER (mapq >= 30) AS n_mapq30,
    coalesce(sum(walk_end - walk_start) FILTER (sound), 0)::BIGINT AS aligned_bp,
    sum(edits) FILTER (sound) / sum(walk_end - walk_start) FILTER (sound AND edits IS NOT NULL) AS edit_rate,
    n_mapped - count(DISTINCT (mate, walk, walk_start)) FILTER (sound) AS n_duplicates
FROM (SELECT DISTINCT * FROM alignments)
LEFT JOIN (SELECT DISTINCT sample_id, read_id, mate, true AS sound FROM sound_steps) USING (sample_id, read_id, mate)
GROUP BY sample_id
