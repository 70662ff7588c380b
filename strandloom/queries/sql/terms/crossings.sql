-- Each passage of a path through a site, with its walk and sequence in the reference's direction.
WITH boundaries AS (
    SELECT *, unnest([left_node, right_node]) AS node_id FROM sites
), visits AS (
    SELECT
        b.contig, b.start_pos, path, genome, hap, step_no AS after_step,
        node_id = left_node AS is_left, rev != if(is_left, left_rev, right_rev) AS mirrored
    FROM boundaries b JOIN steps USING (node_id)
), passages AS (
    SELECT *, lead(after_step) OVER along AS before_step
    FROM visits
    WINDOW along AS (PARTITION BY contig, start_pos, path ORDER BY after_step)
    QUALIFY is_left != mirrored AND lead(is_left) OVER along != is_left AND lead(mirrored) OVER along = mirrored
), inner_steps AS (
    SELECT p.*, if(mirrored, -step_no, step_no) AS place, if(rev != mirrored, '<', '>') || node_id AS step,
        if(mirrored, reverse(translate(spelled, 'ACGT', 'TGCA')), spelled) AS bases
    FROM (SELECT *, unnest(range(after_step, before_step)) AS step_no FROM passages) p JOIN steps USING (path, step_no)
)
SELECT
    contig, start_pos, path, genome, hap, after_step, before_step,
    string_agg(if(step_no > after_step, step, ''), '' ORDER BY place) AS walk,
    string_agg(if(step_no > after_step, bases, ''), '' ORDER BY place) AS seq
FROM inner_steps
GROUP BY ALL
