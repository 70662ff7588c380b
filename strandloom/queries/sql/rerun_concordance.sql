WITH reruns AS (
    SELECT sample_id, written_at AS newer_at, lag(written_at) OVER (PARTITION BY sample_id ORDER BY written_at) AS previous_at
    FROM (SELECT DISTINCT sample_id, written_at FROM vcf_records)
    QUALIFY previous_at IS NOT NULL
), named AS (
    SELECT reruns.*, written_at, chrom, pos, ref_allele, missing, list_sort([allele_list[e + 1] FOR e IN entries]) AS seqs
    FROM reruns JOIN calls USING (sample_id)
)
SELECT
    sample_id, newer_at AS written_at, previous_at,
    count(*) FILTER (a.missing IS NULL) AS n_gained, count(*) FILTER (b.missing IS NULL) AS n_lost,
    count(*) FILTER (a.missing::INT + b.missing::INT > 0) AS n_uncalled,
    count(*) FILTER (NOT a.missing AND NOT b.missing AND a.seqs = b.seqs) AS n_same,
    count(*) FILTER (NOT a.missing AND NOT b.missing AND a.seqs != b.seqs) AS n_changed,
    n_same / nullif(n_same + n_changed, 0) AS concordance
FROM (SELECT * FROM named WHERE written_at = previous_at) a
FULL JOIN (SELECT * FROM named WHERE written_at = newer_at) b USING (sample_id, newer_at, previous_at, chrom, pos, ref_allele)
GROUP BY sample_id, newer_at, previous_at
