WITH best AS (
    SELECT genome, contig, ref_contig, rev, count(*) AS n, sum(n) OVER (PARTITION BY genome, contig) AS total
    FROM anchors
    GROUP BY genome, contig, ref_contig, rev
    QUALIFY row_number() OVER (PARTITION BY genome, contig ORDER BY n DESC, ref_contig, rev) = 1
)
SELECT genome, contig, ref_contig, rev, coalesce(n, 0) AS n_best, coalesce(total, 0)::BIGINT AS n_anchors
FROM contigs LEFT JOIN best USING (genome, contig)
WHERE genome != 'ref'
