"""Test the queries on the sample corpus."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
import tiktoken

from strandloom.llm import queries, sql
from strandloom.llm.corpus import resolve_tokenizer_file
from strandloom.llm.rank_files import SPLIT_PATTERN, parse_ranks
from tests.comparing import assert_same_rows
from tests.llm.corpora import ascii_lower, words
from tests.llm.test_hard_negatives import brute_force
from tests.llm.test_periodic_runs import expected_report_row


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


def tiktoken_encoder(name):
    ranks = parse_ranks(resolve_tokenizer_file(name).read_bytes())
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def read_labels(folder, label_col):
    return {
        row["doc_id"]: row[label_col]
        for row in pq.read_table(f"{folder}/labels.parquet").to_pylist()
    }


def test_deduplicated_lines_match_reference_sql(spark, folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(sql.load_sql("deduplicated_lines")).fetchall()
    assert_same_rows(queries.deduplicated_lines(spark, folder), expected)


def test_predicts_toxicity_on_held_out_documents(spark, folder):
    scores = queries.toxicity_scores(spark, folder).collect()
    labels = read_labels(folder, "toxic")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scores
    )
    for label, min_recall in [(1, 0.8), (0, 0.97)]:
        is_correct = [
            row.predicted == label
            for row in scores
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0


def test_main_texts_match_article_elements(spark, folder):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = [
        (row["page_id"], extract_article(row["html"]))
        for row in pq.read_table(f"{folder}/pages.parquet").to_pylist()
    ]
    assert_same_rows(
        queries.main_texts(spark, folder).select("page_id", "text"), expected
    )


def test_quality_verdicts_count_words_and_meet_min_accuracy(spark, folder, texts):
    verdicts = queries.quality_verdicts(spark, folder).collect()
    labels = read_labels(folder, "quality")
    assert {row.doc_id: row.n_words for row in verdicts} == {
        doc_id: len(words(text)) for doc_id, text in texts.items()
    }
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in verdicts
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_token_length_histogram_matches_tiktoken(spark, folder, texts):
    expected = Counter(
        map(len, map(tiktoken_encoder(queries.RANK_FILE), texts.values()))
    )
    assert {
        row[0]: row[1]
        for row in queries.token_length_histogram(spark, folder).collect()
    } == expected


def test_source_mix_meets_budget_with_at_most_two_copies_per_document(
    spark, folder, texts
):
    mix = queries.source_mix(spark, folder).collect()
    assert {row.doc_id: row.size for row in mix} == {
        doc_id: len(words(text)) for doc_id, text in texts.items()
    }
    assert all(row.taken in (0, row.size, 2 * row.size) for row in mix)
    assert sum(row.taken for row in mix) == pytest.approx(
        1.5 * sum(row.size for row in mix), rel=0.05
    )


def test_near_duplicates_use_four_word_shingles_and_group_identical_texts(
    spark, folder, texts
):
    groups = queries.near_duplicates(spark, folder).collect()
    component_by_tokens = {}
    assert len(groups) == len(texts)
    for row in groups:
        tokens = tuple(words(ascii_lower(texts[row.doc_id])))
        assert row.n_shingles == len(
            {tokens[i : i + 4] for i in range(max(len(tokens) - 3, 1))} - {()}
        )
        assert (
            component_by_tokens.setdefault(tokens or row.doc_id, row.component_id)
            == row.component_id
        )


def test_sampled_encodings_round_trip(spark, folder, texts):
    assert_same_rows(
        queries.sampled_encodings(spark, folder)
        .select("doc_id", "round_trip")
        .distinct(),
        [(doc_id, True) for doc_id in texts],
    )


def test_periodic_runs_match_brute_force(spark, folder, texts):
    assert_same_rows(
        queries.periodic_runs(spark, folder),
        [expected_report_row(doc_id, words(text)) for doc_id, text in texts.items()],
    )


def test_byte_pair_encodings_match_tiktoken(spark, folder, texts):
    encodings = map(tiktoken_encoder(queries.MULTILINGUAL_RANK_FILE), texts.values())
    expected = [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(part.encode()).hexdigest()
                for part in (",".join(map(str, ids)), text)
            ),
        )
        for (doc_id, text), ids in zip(texts.items(), encodings)
    ]
    assert_same_rows(queries.byte_pair_encodings(spark, folder), expected)


def test_hard_negatives_match_brute_force(spark, folder):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/embeddings.parquet").to_pylist()
    ]
    assert_same_rows(
        queries.hard_negatives(spark, folder),
        brute_force(rows, 100, queries.MINING_CONFIG),
    )
