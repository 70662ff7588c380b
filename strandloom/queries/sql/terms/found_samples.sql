-- The last first mate of each id or, failing that, its first single file.
SELECT sample_id, r1, r2
FROM sample_candidates
QUALIFY row_number() OVER (
    PARTITION BY sample_id ORDER BY if(first_mate, string_split(r1, '/'), []) DESC, string_split(r1, '/')) = 1
