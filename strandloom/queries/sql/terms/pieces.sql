-- Each placed feature's overlap with each step of its path.
SELECT
    line_no, s.*, greatest(s.start_pos, f.start_pos) AS ref_start, least(s.end_pos, f.end_pos) AS ref_end,
    if(rev, s.end_pos - ref_end, ref_start - s.start_pos)::INT AS node_start, (node_start + ref_end - ref_start)::INT AS node_end
FROM placed f JOIN steps s ON f.path = s.path AND s.start_pos < f.end_pos AND f.start_pos < s.end_pos
