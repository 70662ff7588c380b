SELECT path, start_pos, substr(seq, start_pos + 1, 1200) AS seq
FROM (SELECT *, unnest(range(0, length(seq), 1000)) AS start_pos FROM path_sequences)
