"""Test that corpus jobs return the same results when shuffle output is lost mid-run, as on executor failure."""

import random
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from strandloom.llm.line_dedup import dedup_lines
from strandloom.llm.mixing import MixtureConfig, cyclic_weights, plan_mix
from strandloom.llm.near_duplicates import near_duplicate_groups
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import make_dataframe, edge_case_documents, random_text

N_FAILURES = 12

JOBS = {
    "line_dedup": dedup_lines,
    "mixing": lambda docs: plan_mix(
        docs, MixtureConfig(cyclic_weights([3, 1, 2]), budget=1.5)
    ),
    "near_dedup": near_duplicate_groups,
}


@pytest.fixture(scope="module")
def docs(spark):
    """Return synthetic documents in groups of five near duplicates that share a long line."""
    rng = random.Random(1)
    bodies = [random_text(rng, 60) for _ in range(20)]
    rows = [(i, f"{bodies[i % 20]}\n{i}", f"s{i % 3}") for i in range(100)]
    rows += [(*row, None) for row in edge_case_documents(500)]
    return make_dataframe(spark, rows, "doc_id bigint, text string, source string")


@pytest.mark.parametrize("name", JOBS)
def test_recomputes_lost_shuffle_output(spark, docs, name):
    expected = collect_rows(JOBS[name](docs))
    spark_env = spark.sparkContext._jsc.sc().env()
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(lambda: collect_rows(JOBS[name](docs)))
        for _ in range(N_FAILURES):
            wait([future], timeout=0.4)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(future.result(), expected)
