"""Check that jobs return the same results when shuffle output is removed mid-run, simulating executor loss."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tests.catalog import QUERIES, get_model_module
from tests.comparing import assert_matches_model, collect_rows
from tests.models.dataset import Dataset

N_FAILURES = 12


@pytest.mark.parametrize("name", ["chain_anchors"])
def test_lost_shuffle_output_is_recomputed(spark, world_dir, name):
    spark_env = spark.sparkContext._jsc.sc().env()
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(lambda: collect_rows(QUERIES[name](spark, world_dir)))
        for _ in range(N_FAILURES):
            wait([future], timeout=0.4)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_model(
        get_model_module(name), name, Dataset(world_dir), future.result()
    )
