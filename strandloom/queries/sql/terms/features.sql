-- The well-formed feature lines, with half-open ranges.
SELECT
    line_no, f[1] AS seqid, f[3] AS type, try_cast(f[4] AS BIGINT) - 1 AS start_pos, try_cast(f[5] AS BIGINT) AS end_pos,
    f[7] AS strand, [item[4:] FOR item IN string_split(f[9], ';') IF starts_with(item, 'ID=')][1] AS id
FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM gff_lines WHERE NOT starts_with(line, '#'))
WHERE len(f) = 9 AND regexp_full_match(f[4], '[0-9]{1,18}') AND regexp_full_match(f[5], '[0-9]{1,18}') AND start_pos >= 0 AND start_pos < end_pos
