"""Streaming results must match batch results regardless of micro-batch boundaries, restarts and replays."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from strandloom import schemas
from strandloom.sources.tables import read_graph_tables
from strandloom.streaming import changelog
from strandloom.streaming.alignments import (
    StreamingGenotypes,
    MappingProgress,
    MatePairs,
)
from strandloom.streaming.changelog import ChangeLog
from strandloom.streaming.discovery import StreamingSampleSheet
from strandloom.streaming.feeds import read_parquet_stream
from tests.comparing import assert_same_rows
from tests.models import coverage, streams
from tests.models.dataset import Dataset
from tests.worlds import START_TIME, make_arrow_table


@pytest.fixture(scope="module")
def data(world_dir):
    return Dataset(world_dir)


class LandingFolder:
    """A streaming source directory that tests write Parquet files to, one per micro-batch."""

    def __init__(self, spark, folder, schema):
        self.folder = folder / "inbox"
        self.schema = schema
        self.folder.mkdir()
        self.stream = read_parquet_stream(spark, self.folder, schema, files_per_batch=1)

    def deliver(self, *batches):
        for rows in batches:
            pq.write_table(
                make_arrow_table(rows, self.schema),
                self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            )


def split_into_three_batches(rows):
    shuffled = random.Random(4).sample(rows, len(rows))
    return [shuffled[i::3] for i in range(3)]


def crash_after_writing(monkeypatch, start_query):
    """Run a query that fails after batch 1 is written to a table but before Spark commits it to the checkpoint."""
    original_apply = ChangeLog.apply

    def apply_then_fail(log, batch_df, batch_id):
        original_apply(log, batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(ChangeLog, "apply", apply_then_fail)
        start_query().awaitTermination()


def test_hourly_mapping_progress_recovers_after_crash(
    spark, data, tmp_path, monkeypatch
):
    landing = LandingFolder(spark, tmp_path, schemas.TIMED_ALIGNMENTS)
    landing.deliver(*split_into_three_batches(data.alignments))
    crash_after_writing(
        monkeypatch, lambda: MappingProgress(spark, tmp_path).start(landing.stream)
    )
    MappingProgress(spark, tmp_path).start(landing.stream).awaitTermination()
    assert_same_rows(
        MappingProgress(spark, tmp_path).read(), streams.stream_mapping_progress(data)
    )


def test_replayed_batch_does_not_double_count_coverage(
    spark, data, tmp_path, monkeypatch
):
    landing = LandingFolder(spark, tmp_path, schemas.TIMED_ALIGNMENTS)
    graph = read_graph_tables(spark, data.folder)
    landing.deliver(*split_into_three_batches(data.alignments))
    crash_after_writing(
        monkeypatch,
        lambda: StreamingGenotypes(spark, tmp_path).start(landing.stream, graph, "ref"),
    )
    StreamingGenotypes(spark, tmp_path).start(
        landing.stream, graph, "ref"
    ).awaitTermination()
    assert_same_rows(
        StreamingGenotypes(spark, tmp_path).read(), streams.stream_genotypes(data)
    )
    assert_same_rows(
        StreamingGenotypes(spark, tmp_path).read_coverage(),
        coverage.edge_coverage(data),
    )


def test_mates_are_paired_exactly_once_across_restart(spark, data, tmp_path):
    landing = LandingFolder(spark, tmp_path, schemas.TIMED_ALIGNMENTS)
    batches = split_into_three_batches(data.alignments)
    assert MatePairs(spark, tmp_path).read().isEmpty()
    for new_batches in (batches[:2], [batches[2] + batches[0]]):
        landing.deliver(*new_batches)
        MatePairs(spark, tmp_path).start(landing.stream).awaitTermination()
    assert_same_rows(MatePairs(spark, tmp_path).read(), streams.stream_mate_pairs(data))


def test_streaming_sample_sheet_matches_batch_result(
    spark, data, tmp_path, monkeypatch
):
    landing = LandingFolder(spark, tmp_path, schemas.FILES)
    landing.deliver(*split_into_three_batches(data.fastq_files))
    crash_after_writing(
        monkeypatch, lambda: StreamingSampleSheet(spark, tmp_path).start(landing.stream)
    )
    StreamingSampleSheet(spark, tmp_path).start(landing.stream).awaitTermination()
    assert_same_rows(
        StreamingSampleSheet(spark, tmp_path).read(),
        streams.stream_sample_discovery(data),
    )


def test_r2_file_is_single_end_sample_until_r1_arrives(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path, schemas.FILES)
    sheet = StreamingSampleSheet(spark, tmp_path)
    r1_path = "/a/x_1_clean.fq.gz"
    r2_path = "/a/x_2_clean.fq.gz"
    for path, expected in (
        (r2_path, ("x_2_clean", r2_path, None)),
        (r1_path, ("x", r1_path, r2_path)),
    ):
        landing.deliver([(path, False, 1, START_TIME)])
        sheet.start(landing.stream).awaitTermination()
        assert_same_rows(sheet.read().drop("ready_at"), [expected])


def test_changelog_reads_are_consistent_across_snapshots(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(changelog, "SNAPSHOT_EVERY", 3)
    log = ChangeLog(spark, tmp_path, "key int, value int", ["key"])
    rng = random.Random(1)
    expected_states = [{}]
    for batch_id in range(7):
        changes = [
            (key, batch_id, rng.random() < 0.3) for key in rng.sample(range(6), 3)
        ]
        log.apply(table(changes, "key int, value int, deleted boolean"), batch_id)
        merged = expected_states[-1] | {
            key: None if deleted else value for key, value, deleted in changes
        }
        expected_states.append(
            {key: value for key, value in merged.items() if value is not None}
        )
    assert sorted(folder.name for folder in tmp_path.glob("snapshot-*")) == [
        "snapshot-3",
        "snapshot-6",
    ]
    for before_batch_id, expected in enumerate(expected_states):
        assert_same_rows(log.read(before_batch_id), expected.items())


def test_lookup_prunes_unmatched_buckets(spark, table, tmp_path):
    log = ChangeLog(spark, tmp_path, "id int, value int", ["id"], "id % 4")
    for batch_id in range(2):
        log.apply(
            table([(key, batch_id) for key in range(8)], "id int, value int"), batch_id
        )
    matched_df = log.read(matching=table([(1,)], "id int"))
    assert_same_rows(matched_df, [(1, 1)])
    assert {file.split("/")[-2] for file in matched_df.inputFiles()} == {"bucket=1"}
