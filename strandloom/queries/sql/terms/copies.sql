-- Every copy of every feature, and whether it is conserved well enough.
WITH merged AS (
    SELECT
        line_no, path, genome, hap, copy_no, reversed, min(hit_start) AS copy_start, max(hit_end) AS copy_end,
        min(ref_start) AS ref_start, max(ref_end) AS ref_end, sum(hit_end - hit_start)::BIGINT AS shared_bp
    FROM hits
    GROUP BY ALL
)
SELECT merged.*, type, strand, start_pos, end_pos, 5 * shared_bp >= 4 * greatest(end_pos - start_pos, copy_end - copy_start) AS accepted
FROM merged JOIN placed USING (line_no)
