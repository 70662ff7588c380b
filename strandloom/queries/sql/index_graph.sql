WITH chunks AS (
    SELECT path, origin, substr(seq, origin + 1, 128) AS chunk
    FROM (SELECT *, unnest(range(0, length(seq), 100)) AS origin FROM path_sequences)
), words AS (
    SELECT path, origin + shift AS pos, substr(chunk, shift + 1, 29) AS word, least(word, reverse(translate(word, 'ACGT', 'TGCA'))) AS kmer
    FROM (SELECT *, unnest(range(100)) AS shift FROM chunks)
    WHERE regexp_full_match(word, '[ACGT]{29}')
), windows AS (
    SELECT *, if(count(*) OVER ahead = 11, min(kmer) OVER ahead, NULL) AS smallest
    FROM words
    WINDOW ahead AS (PARTITION BY path ORDER BY pos RANGE BETWEEN CURRENT ROW AND 10 FOLLOWING)
)
SELECT path, pos, kmer, kmer != word AS rev
FROM windows
QUALIFY kmer = max(smallest) OVER (PARTITION BY path ORDER BY pos RANGE BETWEEN 10 PRECEDING AND CURRENT ROW)
