"""Tests for byte-level BPE on synthetic texts, using tiktoken as the reference."""

import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from strandloom.errors import InputError
from strandloom.llm import byte_pairs
from strandloom.llm.byte_pairs import BytePairCodec
from strandloom.llm.corpus import resolve_tokenizer_file
from strandloom.llm.queries import MULTILINGUAL_RANK_FILE
from strandloom.llm.rank_files import SPLIT_PATTERN, character_classes, split_words
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import make_dataframe, edge_case_documents

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec.from_file(resolve_tokenizer_file(MULTILINGUAL_RANK_FILE))


def assert_encoding_matches_tiktoken(spark, codec, rows):
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )
    result = codec.encode(make_dataframe(spark, rows)).withColumn(
        "decoded", codec.decode("ids")
    )
    assert_same_rows(
        result,
        [
            (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize("n_common", [0, 300])
def test_encodes_edge_cases_regardless_of_common_word_limit(
    spark, codec, monkeypatch, n_common
):
    monkeypatch.setattr(byte_pairs, "MAX_COMMON_WORDS", n_common)
    whitespace_text = "it's  they'RE \u00a0x\u2003\u2003y \x85\x1c\u180e z\u3000 \n\n 12 ٣½ <|endoftext|>  "
    recent_unicode_text = "a\U0001e4d0b a\U000323b0b 1\U0001e4f02 a\U00016d43's"
    assert_encoding_matches_tiktoken(
        spark,
        codec,
        [*edge_case_documents(), (1, whitespace_text), (2, recent_unicode_text)],
    )


def test_encodes_very_long_words(spark, codec):
    letters = "".join(random.Random(1).choices("etaoinshré漢", k=6_000))
    rows = list(
        enumerate(
            [" " + "a" * 30_001, " " * 10_000 + "x", letters, "-=" * 3_000, "7" * 5_000]
        )
    )
    assert_encoding_matches_tiktoken(spark, codec, rows)


def test_encodes_with_shuffled_ranks_and_undersized_windows(spark, monkeypatch):
    monkeypatch.setattr(byte_pairs, "WINDOWS", [2, 6, 12, 1 << 30])
    rng = random.Random(2)
    tokens = list(
        dict.fromkeys(bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(70))
    )
    rng.shuffle(tokens)
    codec = BytePairCodec(
        SINGLE_BYTES | {token: 256 + i for i, token in enumerate(tokens)}
    )
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(1, 60))))
        for doc_id in range(500)
    ]
    assert_encoding_matches_tiktoken(
        spark, codec, rows + [(None, token.decode()) for token in tokens]
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none() | st.text("'''strevmld S7½é漢😀.\n\x1c\x85\u2003", max_size=25),
        max_size=6,
    )
)
def test_split_words_matches_regex(texts):
    words, counts = split_words(pa.array(texts, pa.string()), character_classes())
    expected = [regex.findall(SPLIT_PATTERN, text or "") for text in texts]
    assert words.cast(pa.string()).to_pylist() == [
        word for matches in expected for word in matches
    ]
    assert counts.tolist() == list(map(len, expected))


def test_decode_handles_edge_case_ids(table, codec):
    partial_utf8_id = codec.ranks[b"\xc3"]
    rows = enumerate([[], None, [partial_utf8_id], [1, -1], [1, 10**6], [1, None]])
    decoded = (
        table(rows, "no int, ids array<int>")
        .orderBy("no")
        .select(codec.decode("ids").alias("bytes"))
    )
    assert (
        collect_rows(decoded)
        == [(b"",), (None,), (b"\xc3",)] + [('"\ufffd'.encode(),)] * 3
    )


def test_accepts_empty_input_and_rejects_incomplete_vocabulary(spark, codec):
    assert codec.encode(make_dataframe(spark, [])).count() == 0
    with pytest.raises(InputError):
        BytePairCodec({b"a": 0})
