"""End-to-end pipeline tests on a synthetic corpus with injected data quality issues and edge cases."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from strandloom.execution import materialize
from strandloom.llm.corpus import CORPUS_SCHEMAS
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    make_dataframe,
    edge_case_documents,
    random_text,
    words,
)
from tests.worlds import make_arrow_table

BOILERPLATE_NOTICE = "This notice stands under very many of the documents."
TOXIC = set(range(0, 300, 6))
NEAR_COPIES = set(range(400, 440))


def write_corpus(corpus_dir, **tables):
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, CORPUS_SCHEMAS[name]), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input rows and each stage's output rows, keyed by stage name."""
    rng = random.Random(1)
    texts = {
        i: random_text(rng, 90)
        + " grumxa grumxer" * 2 * (i in TOXIC)
        + f"\n{BOILERPLATE_NOTICE}" * (i % 2)
        for i in range(300)
    }
    texts |= {doc_id: f"{texts[2]} {doc_id}" for doc_id in NEAR_COPIES}
    rows = [
        (doc_id, text, "en", f"s{doc_id % 5}", len(text))
        for doc_id, text in texts.items()
    ]
    rows += [(*row, None, None, None) for row in edge_case_documents(5000)]
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        labels=[(i, 1, int(i in TOXIC)) for i in range(200)],
    )
    docs_df = make_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    results = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        results[name] = docs_df.collect()
    return results


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_toxicity_stage_drops_only_toxic_documents(outputs):
    assert ids(outputs["input"]) - ids(outputs["toxicity"]) == Counter(TOXIC)


def test_line_dedup_keeps_one_copy_and_updates_n_chars(outputs):
    assert ids(outputs["line_dedup"]) == ids(outputs["toxicity"])
    assert [
        row.doc_id
        for row in outputs["line_dedup"]
        if BOILERPLATE_NOTICE in (row.text or "")
    ] == [299]
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in outputs["line_dedup"]
    )


def test_near_dedup_keeps_one_document_per_group(outputs):
    assert ids(outputs["line_dedup"]) - ids(outputs["near_dedup"]) == Counter(
        [*NEAR_COPIES, 907]
    )


def test_mixing_upsamples_documents_to_budget(outputs):
    before, after = (
        Counter(map(tuple, outputs[name])) for name in ("near_dedup", "mixing")
    )
    assert all(count <= 2 * before[row] for row, count in after.items())
    word_counts = [
        sum(len(words(row.text)) for row in outputs[name])
        for name in ("near_dedup", "mixing")
    ]
    assert word_counts[1] / word_counts[0] == pytest.approx(1.5, abs=0.2)


def test_encodes_all_mixed_rows_and_preserves_columns_through_mixing(outputs):
    assert ids(row for row in outputs["sentencepiece"] if row.sample_no == 0) == ids(
        outputs["mixing"]
    )
    assert all(row.round_trip for row in outputs["sentencepiece"])
    assert outputs["mixing"][0].asDict().keys() == outputs["input"][0].asDict().keys()
    assert {row[5:] for row in outputs["mixing"]} == {tuple(CONFLICTING_COLUMNS)}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=[], labels=[])
    ).isEmpty()
