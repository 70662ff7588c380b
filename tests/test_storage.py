"""Tests for I/O on Hadoop-only filesystems and for failure handling. All test data is synthetic."""

import gzip
import random
from collections import Counter

import pytest
from pyspark import TaskContext

from strandloom import schemas
from strandloom.operators.graph import step_offsets
from strandloom.plans import samples
from strandloom.sources import bgzf, fastq, listing, raw, text, text_parts
from strandloom.sources.stores import fastq_store
from tests.comparing import assert_same_rows, collect_rows

SAMPLES_SCHEMA = "sample_id string, r1 string, r2 string"


@pytest.fixture
def remote(spark, tmp_path):
    """Mount ``tmp_path`` at a ViewFS URI that resolves only through the session's Hadoop configuration."""
    mount_table = f"mount{random.getrandbits(48)}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"


@pytest.fixture
def split_size(spark):
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def fastq_text(n_reads):
    rng, reads = random.Random(n_reads), []
    for i in range(n_reads):
        reads.append(
            (
                f"r{i}",
                *(
                    "".join(rng.choices(alphabet, k=i % 50 + 1))
                    for alphabet in ("ACGT", "@+I")
                ),
            )
        )
    return (
        reads,
        "".join(f"@{name}\n{seq}\n+\n{qual}\n" for name, seq, qual in reads).encode(),
    )


def test_write_task_retry_is_idempotent(table, tmp_path, remote, monkeypatch):
    original_up_to_line_ends = text_parts._up_to_line_ends
    failure_marker = tmp_path / "failed"

    def fail_first_attempt(batches):
        yield from original_up_to_line_ends(batches)
        if not TaskContext.get().attemptNumber():
            failure_marker.touch()
            raise OSError("a made-up loss of the executor")

    monkeypatch.setattr(text_parts, "_up_to_line_ends", fail_first_attempt)
    lines_df = table(
        [(i, str(i), i % 2 == 0) for i in range(6)],
        "no int, line string, continued boolean",
    )
    text.write_file(lines_df, f"{remote}/out/file", ["no"])
    assert failure_marker.exists() and {
        file.read_text() for file in tmp_path.glob("out/[!.]*")
    } == {"01\n23\n45\n"}


def test_lists_and_loads_archive_on_hadoop_filesystem(
    spark, tmp_path, remote, monkeypatch
):
    monkeypatch.setattr(listing, "ENTRIES_PER_TABLE", 3)
    reads, uncompressed = fastq_text(30)
    gzipped = gzip.compress(uncompressed)
    files = {
        "a 1/A_1_clean.fq.gz": gzipped,
        "a 1/A_2_clean.fq.gz": bgzf.compress(uncompressed),
        "_b/.B [%41].fq": uncompressed,
    }
    files |= {
        "flipped.fq.gz": gzipped[:99] + bytes([gzipped[99] ^ 1]) + gzipped[100:],
        "c/d/empty.fq": b"",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    files_df = listing.list_files(spark, f"{remote}/in")
    sizes_df = files_df.where("NOT is_dir AND year(modified_at) > 2000").select(
        "path", "size_bytes"
    )
    assert_same_rows(
        sizes_df,
        [(f"{remote}/in/{name}", len(content)) for name, content in files.items()],
    )

    samples.discover_samples(spark, files_df, f"{remote}/sheet.csv")
    report_df = samples.load_reads(spark, f"{remote}/sheet.csv", f"{remote}/store")
    failed_df = report_df.where("fault IS NOT NULL").selectExpr(
        "sample_id", "file_error IS NOT NULL"
    )
    assert_same_rows(failed_df, [("flipped", True), ("empty", False)])
    sample_mates = ("A", 1), ("A", 2), (".B [%41]", 1)
    expected = [
        (sample, read_id, mate, *read)
        for sample, mate in sample_mates
        for read_id, read in enumerate(reads, 1)
    ]
    assert_same_rows(fastq_store(spark, f"{remote}/store").read("reads"), expected)


@pytest.mark.parametrize(("block_text", "split_bytes"), [(30, 211), (700, 1000)])
def test_bgzf_file_is_split_across_tasks(
    spark, table, tmp_path, split_size, monkeypatch, block_text, split_bytes
):
    monkeypatch.setattr(bgzf, "BLOCK_TEXT", block_text)
    reads, uncompressed = fastq_text(40 if block_text < 100 else 200)
    bgzipped = bgzf.compress(uncompressed)
    files = {
        "blocked": bgzipped,
        "stream": gzip.compress(uncompressed),
        "damaged": bgzipped[:1500] + bgzipped[1501:],
    }
    for name, content in files.items():
        (tmp_path / f"{name}.gz").write_bytes(content)
    split_size(split_bytes)
    parts = raw.find_parts(
        spark, [f"{tmp_path}/{name}.gz" for name in ("blocked", "stream")]
    )[0]
    tasks_df = raw.scan_splits(
        spark, parts, raw.text_blocks, raw.BLOCK_SCHEMA
    ).selectExpr("part_no", "spark_partition_id() AS task")
    tasks_per_part = Counter(part_no for part_no, _ in set(collect_rows(tasks_df)))
    assert tasks_per_part[0] > 3 and tasks_per_part[1] == 1

    loaded_rows = collect_rows(
        fastq.read_fastq(
            table(
                [(name, f"{tmp_path}/{name}.gz", None) for name in files],
                SAMPLES_SCHEMA,
            )
        )
    )
    expected = [
        (name, read_id, 1, *read, None)
        for name in ("blocked", "stream")
        for read_id, read in enumerate(reads, 1)
    ]
    assert_same_rows([row for row in loaded_rows if not row[-1]], expected)
    assert [row[0] for row in loaded_rows if row[-1]] == ["damaged"]


def make_edge_coverage(table, sample_id, n_reads):
    return table([(sample_id, 1, False, 2, False, n_reads)], schemas.EDGE_COVERAGE)


def stored_counts(store):
    return dict(collect_rows(store.read("edges").select("sample_id", "n_reads")))
