-- The 31-mers that occur once in an assembly and once in the reference.
WITH chunks AS (
    SELECT genome, contig, origin, substr(seq, origin + 1, 130) AS chunk
    FROM (SELECT *, unnest(range(0, length(seq), 100)) AS origin FROM contigs)
), words AS (
    SELECT genome, contig, origin + shift AS pos, substr(chunk, shift + 1, 31) AS word
    FROM (SELECT *, unnest(range(100)) AS shift FROM chunks)
), lone AS (
    SELECT *, least(word, reverse(translate(word, 'ACGT', 'TGCA'))) AS kmer
    FROM words
    WHERE regexp_full_match(word, '[ACGT]{31}')
    QUALIFY count(*) OVER (PARTITION BY genome, kmer) = 1
)
SELECT a.genome, a.contig, a.pos, r.contig AS ref_contig, r.pos AS ref_pos, a.word != r.word AS rev
FROM lone a JOIN lone r USING (kmer)
WHERE a.genome != 'ref' AND r.genome = 'ref'
