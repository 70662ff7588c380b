"""Check on synthetic sequences that matching reads to transcripts does not shuffle one row per k-mer."""

import numpy as np
import pyarrow as pa

from strandloom.functions import kmers
from strandloom.operators.expression import K, TranscriptIndex, fragment_classes
from tests.comparing import collect_rows
from tests.shuffles import dna, make_read_pairs, shuffled, without_broadcasts


def test_fragment_classification_shuffles_few_rows(spark, table):
    genome = dna(1300)
    packed_kmers = kmers.batch_kmers(pa.array([genome]), K)[0].tolist()
    kmers_df = table(
        [(kmer, 1 + (pos >= 500)) for pos, kmer in enumerate(packed_kmers)],
        "kmer bigint, colour bigint",
    )
    colours_df = table([(1, [7]), (2, [7, 8])], "colour bigint, members array<bigint>")
    with without_broadcasts(spark), shuffled(spark) as metrics:
        classes = collect_rows(
            fragment_classes(
                make_read_pairs(table, genome),
                TranscriptIndex(None, kmers_df, colours_df),
            )
        )
    assert sorted((list(members), n) for _, members, n in classes) == [
        ([7], 500),
        ([7, 8], 500),
    ]
    assert metrics.n_rows < 10_000


def test_adjacent_kmers_share_minimizers_regardless_of_canonical_strand():
    minimizer_hashes = kmers.kmer_minimizer_hashes(
        kmers.batch_kmers(pa.array([dna(6000)]), K)[0], K, 21
    )
    assert 800 < len(np.unique(minimizer_hashes)) < 1200
