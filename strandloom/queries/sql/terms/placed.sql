-- The features that lie on a reference path.
SELECT features.*, path
FROM features JOIN path_sequences ON path = 'ref#0#' || seqid
WHERE end_pos <= length(seq)
