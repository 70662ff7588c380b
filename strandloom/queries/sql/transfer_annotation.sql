SELECT
    line_no, path, copy_no, genome, copy_start + 1 AS gff_start, copy_end AS gff_end,
    CASE WHEN reversed AND strand = '+' THEN '-' WHEN reversed AND strand = '-' THEN '+' ELSE strand END AS strand, shared_bp
FROM copies
WHERE accepted
