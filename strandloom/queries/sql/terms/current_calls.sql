-- The records of each sample's latest file.
SELECT * FROM calls QUALIFY written_at = max(written_at) OVER (PARTITION BY sample_id)
