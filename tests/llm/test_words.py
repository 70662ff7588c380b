"""Test word tokenization, hashing and prefix sums."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strandloom.llm.arrays import iter_chunk_slices
from strandloom.llm.prefix_sums import prefix_sums
from strandloom.llm.words import Words, hash_texts
from tests.comparing import assert_same_rows
from tests.llm.corpora import ascii_lower, words

TEXTS = st.lists(st.none() | st.text("aAbÉ \t\n\x00 😀", max_size=40), max_size=8)


@given(TEXTS)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    actual = Words.of(pa.array(texts, pa.string()))
    expected = [words(ascii_lower(text)) for text in texts]
    assert actual.counts.tolist() == list(map(len, expected))
    all_words = [word for tokens in expected for word in tokens]
    hashes = actual.hashes().tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_hash_depends_on_every_byte_and_its_position():
    texts = ["a" * 99, "a" * 99 + "\x00", "12345678abcdefgh", "abcdefgh12345678"]
    texts += ["a" * pos + "b" + "a" * (98 - pos) for pos in range(99)]
    assert len(np.unique(hash_texts(pa.array(texts)))) == len(texts)


def test_chunks_cover_all_rows_and_isolate_oversized_row():
    chunks = list(iter_chunk_slices(pa.array(["x" * 10, None, "x" * 5000, "y"]), 200))
    assert chunks == [slice(0, 2), slice(2, 3), slice(3, 4)]


def test_prefix_sums_span_range_partitions_of_skewed_group(spark):
    df = spark.range(3000).select(
        "id", F.when(F.col("id") % 10 > 0, "hot").alias("name")
    )
    result_df = prefix_sums(df, F.col("name"), [F.desc("id")], {"total": F.col("id")})
    totals, expected = {"hot": 0, None: 0}, []
    for row_id in reversed(range(3000)):
        name = "hot" if row_id % 10 else None
        totals[name] += row_id
        expected.append((row_id, name, totals[name]))
    assert_same_rows(result_df, expected)
