-- Successive backbone steps a and b of each path, and how they lie on the reference.
WITH anchored AS (
    SELECT s.path, {
        step_no: s.step_no, end_pos: s.end_pos, node_id: node_id,
        contig: r.contig, ref_step: r.step_no, reversed: s.rev != r.rev} AS a
    FROM steps s JOIN backbone r USING (node_id)
), hops AS (
    SELECT *, lead(a) OVER (PARTITION BY path ORDER BY a.step_no) AS b FROM anchored
)
SELECT *, CASE
    WHEN a.contig != b.contig THEN 'translocation'
    WHEN a.reversed != b.reversed THEN 'inversion'
    WHEN if(a.reversed, b.ref_step < a.ref_step, b.ref_step > a.ref_step) THEN 'collinear'
    ELSE 'back_jump' END AS kind
FROM hops
WHERE b IS NOT NULL
