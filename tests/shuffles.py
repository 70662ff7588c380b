"""Helpers for measuring shuffle volume from a local session's executor metrics, plus synthetic genome inputs."""

import random
from contextlib import contextmanager
from types import SimpleNamespace

from strandloom import schemas
from tests.models.dataset import revcomp
from tests.small_graph import make_graph


@contextmanager
def shuffled(spark):
    """Measure a block's shuffle writes, setting ``n_rows`` and ``n_bytes`` on the yielded object when it exits."""
    registry = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
        .metricRegistry()
    )
    counters = [
        registry.counter(name)
        for name in ("shuffleRecordsWritten", "shuffleBytesWritten")
    ]
    baseline = [counter.getCount() for counter in counters]
    metrics = SimpleNamespace()
    yield metrics
    metrics.n_rows, metrics.n_bytes = (
        counter.getCount() - start for counter, start in zip(counters, baseline)
    )


@contextmanager
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that joins are planned as they would be for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def dna(length, seed=0):
    return "".join(random.Random(seed).choices("ACGT", k=length))


def make_identical_haplotype_graph(table, genome, n_haplotypes):
    nodes = {
        node_id: genome[start : start + 100]
        for node_id, start in enumerate(range(0, len(genome), 100), 1)
    }
    walk = "".join(f">{node}" for node in nodes)
    return make_graph(table, nodes, {f"g{i}#0#c": walk for i in range(n_haplotypes)})


def make_read_pairs(table, genome):
    """Create a pair of 100 bp mates from a 300 bp fragment at each start position, which is also the read ID."""
    fragments = (genome[start : start + 300] for start in range(len(genome) - 300))
    pairs = (
        (read_id, enumerate((seq[:100], revcomp(seq)[:100]), 1))
        for read_id, seq in enumerate(fragments)
    )
    return table(
        [
            ("s", read_id, mate, "", seq)
            for read_id, mates in pairs
            for mate, seq in mates
        ],
        schemas.READS,
    )
