WITH grid AS (
    SELECT line_no, type, unnest((SELECT list(DISTINCT genome) FROM steps WHERE genome != 'ref')) AS genome FROM placed
), outcomes AS (
    SELECT line_no, genome, max(n) AS n_copies
    FROM (SELECT line_no, genome, hap, count(*) FILTER (accepted) AS n FROM copies GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    genome, type, count(*) AS n_features, count(*) FILTER (n_copies > 0) AS n_transferred,
    count(*) FILTER (n_copies = 0) AS n_partial, count(*) FILTER (n_copies IS NULL) AS n_absent,
    count(*) FILTER (n_copies > 1) AS n_multi_copy
FROM grid LEFT JOIN outcomes USING (line_no, genome)
GROUP BY ALL
