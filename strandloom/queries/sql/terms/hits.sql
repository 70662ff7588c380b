-- The pieces on the other genomes' paths, numbered into copies.
WITH found AS (
    SELECT
        line_no, s.path, s.genome, s.hap, s.rev != p.rev AS reversed, ref_start, ref_end,
        if(s.rev, s.end_pos - node_end, s.start_pos + node_start) AS hit_start, hit_start + ref_end - ref_start AS hit_end
    FROM (SELECT * FROM pieces QUALIFY count(*) OVER (PARTITION BY line_no, node_id) = 1) p JOIN steps s USING (node_id)
    WHERE s.genome != 'ref'
), linked AS (
    SELECT *,
        reversed = lag(reversed) OVER along
        AND if(reversed, ref_start < lag(ref_start) OVER along, ref_start > lag(ref_start) OVER along)
        AND hit_start - lag(hit_end) OVER along <= 10000 AS continues
    FROM found
    WINDOW along AS (PARTITION BY line_no, path ORDER BY hit_start)
)
SELECT *, (sum(if(continues, 0, 1)) OVER (PARTITION BY line_no, path ORDER BY hit_start))::INT AS copy_no FROM linked
