WITH positions AS (
    SELECT contig, node_id, pos, if(rev, end_pos - 1 - pos, pos - start_pos) AS base,
        node_id IN (SELECT node_id FROM backbone) AS on_backbone,
        unnest((SELECT list(DISTINCT sample_id) FROM alignments)) AS sample_id
    FROM (SELECT *, unnest(range(start_pos, end_pos)) AS pos FROM steps WHERE genome = 'ref')
), windows AS (
    SELECT
        sample_id, contig, pos - pos % 1000 AS start_pos, count(*) FILTER (on_backbone) AS backbone_bp,
        coalesce(sum(depth) FILTER (on_backbone), 0)::BIGINT AS depth_sum
    FROM positions LEFT JOIN base_depths USING (sample_id, node_id, base)
    GROUP BY ALL
)
SELECT *,
    depth_sum / nullif(backbone_bp, 0) AS mean_depth,
    mean_depth * sum(backbone_bp) OVER whole / nullif(sum(depth_sum) OVER whole, 0) AS depth_ratio
FROM windows
WINDOW whole AS (PARTITION BY sample_id)
