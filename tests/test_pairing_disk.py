"""Check on synthetic genomes and reads that mate pairing keeps disk usage low."""

import random
from pathlib import Path

import pytest
from strandloom.execution import new_scratch_path, scratch_scope
from strandloom.operators import packets
from tests.comparing import assert_same_rows
from tests.models.mapping import minimizers
from tests.shuffles import dna, shuffled


@pytest.fixture
def new_scratch(spark):
    """Yield a function that returns the scratch Parquet files created by the test that still exist."""
    scratch_dir = Path(new_scratch_path(spark)).parent
    preexisting_files = set(scratch_dir.rglob("*.parquet"))
    with scratch_scope(spark):
        yield lambda: set(scratch_dir.rglob("*.parquet")) - preexisting_files


def test_packets_store_each_run_of_equal_keys_once(spark, table):
    rng = random.Random(0)
    keys = [rng.getrandbits(63) for _ in range(5000)]
    df = table([(key,) for key in keys for _ in range(9)], "key bigint").coalesce(1)
    with shuffled(spark) as metrics:
        sharded_df = packets.map_shards(
            df, "key", 2, lambda shard: iter(shard.to_batches()), "key bigint"
        )
        assert_same_rows(sharded_df, [(key,) for key in keys] * 9)
    assert metrics.n_bytes < 12 * len(keys)
