-- Overlapping excursions, merged.
WITH excursions AS (
    SELECT a.contig, least(a.ref_step, b.ref_step) AS lo, greatest(a.ref_step, b.ref_step) AS hi, count(*) AS n
    FROM backbone_hops
    WHERE kind = 'collinear' AND (b.step_no - a.step_no > 1 OR abs(b.ref_step - a.ref_step) > 1)
    GROUP BY ALL
), reached AS (
    SELECT *, max(hi) OVER (PARTITION BY contig ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM excursions
), labelled AS (
    SELECT *, max(if(lo < reach, NULL, lo)) OVER (PARTITION BY contig ORDER BY lo, hi) AS first_step FROM reached
), merged AS (
    SELECT contig, first_step, max(hi) AS last_step, sum(n)::BIGINT AS n_excursions FROM labelled GROUP BY ALL
)
SELECT
    m.contig, l.end_pos AS start_pos, r.start_pos AS end_pos, l.node_id AS left_node, r.node_id AS right_node,
    n_excursions, l.rev AS left_rev, r.rev AS right_rev, right(l.spelled, 1) AS base_before
FROM merged m
JOIN backbone l ON l.contig = m.contig AND l.step_no = first_step
JOIN backbone r ON r.contig = m.contig AND r.step_no = last_step
