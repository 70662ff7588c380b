-- What each path spells.
SELECT path, genome, hap, contig, string_agg(spelled, '' ORDER BY step_no) AS seq
FROM steps
GROUP BY ALL
