WITH of_records AS (
    SELECT
        sample_id, count(*) AS n_records, count(*) FILTER (missing) AS n_missing, count(*) FILTER (entries[1] != entries[2]) AS n_het,
        count(*) FILTER (entries[1] = entries[2] AND entries[1] > 0) AS n_hom, avg(dp) AS mean_dp
    FROM current_calls
    GROUP BY ALL
), carried AS (
    SELECT *, ref_allele || alt_allele AS change, count(*) OVER (PARTITION BY chrom, pos, ref_allele, alt_allele) AS n_carriers
    FROM dosages
    WHERE dosage > 0
)
SELECT of_records.*,
    count(*) FILTER (length(ref_allele) != length(alt_allele)) AS n_indels,
    count(*) FILTER (regexp_full_match(change, 'AG|GA|CT|TC')) AS n_transitions,
    count(*) FILTER (regexp_full_match(change, '[AG][CT]|[CT][AG]')) AS n_transversions,
    count(*) FILTER (n_carriers = 1) AS n_private
FROM of_records LEFT JOIN carried USING (sample_id)
GROUP BY ALL
