"""Tests for reading and writing text formats. All reads, names and corrupt files are synthetic."""

import gzip
import random

import pytest

from strandloom.errors import InputError
from strandloom.plans import samples
from strandloom.sources import fastq, listing, raw, sheets, text
from strandloom.sources.stores import fastq_store
from tests.comparing import assert_same_rows, collect_rows
from tests.models.dataset import md5

LINES = [f"line {i} é" * (i % 4) for i in range(300)]


@pytest.fixture
def many_splits(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": 700,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def fastq_text(reads, line_end="\n"):
    return "".join(
        line + line_end
        for name, seq, qual in reads
        for line in (f"@{name}", seq, "+", qual)
    ).encode()


@pytest.mark.parametrize("name", ["a+b %41 [1].txt", "out.txt.gz"])
@pytest.mark.parametrize("as_parts", [False, True])
def test_line_order_is_preserved_in_single_and_part_files(
    spark, table, many_splits, tmp_path, name, as_parts
):
    path = tmp_path / name
    text.write_file(
        table(reversed(list(enumerate(LINES))), "no int, line string"),
        path,
        ["no"],
        as_parts,
    )
    content = (
        b"".join(part.read_bytes() for part in sorted(path.glob("part-*")))
        if as_parts
        else path.read_bytes()
    )
    assert (
        gzip.decompress(content) if name.endswith(".gz") else content
    ).decode().split("\n") == [*LINES, ""]
    assert_same_rows(text.read_lines(spark, path), enumerate(LINES, 1))
    assert [child.name for child in tmp_path.iterdir() if child.suffix != ".crc"] == [
        name
    ]


def test_write_files_applies_layout_to_all_files_and_joins_continued_lines(
    table, many_splits, tmp_path
):
    rows = [
        (f"{name}/f", i, str(i % 10), i % 100 < 99)
        for name in "abc"
        for i in range(300)
    ]
    lines_df = table(
        [*rows, ("d", 0, "x", False)],
        "file string, no int, line string, continued boolean",
    )
    text.write_files(lines_df, tmp_path / "whole", ["no"])
    text.write_files(lines_df, tmp_path / "parts", ["no"], as_parts=True)
    assert {(tmp_path / f"whole/{name}/f").read_text() for name in "abc"} == {
        ("0123456789" * 10 + "\n") * 3
    }
    assert all(
        (tmp_path / "parts" / name).is_dir() for name in ("a/f", "b/f", "c/f", "d")
    )
    with pytest.raises(FileExistsError):
        text.write_files(lines_df.replace("x", "y"), tmp_path / "whole", ["no"])
    assert (tmp_path / "whole/d").read_text() == "x\n"


def test_write_file_never_overwrites_and_writes_empty_file_for_empty_input(
    table, tmp_path
):
    (tmp_path / "kept").write_text("mine")
    with pytest.raises(FileExistsError):
        text.write_file(table([("new",)], "line string"), tmp_path / "kept", ["line"])
    text.write_file(table([], "line string"), tmp_path / "empty.gz", ["line"])
    assert (tmp_path / "kept").read_text() == "mine" and gzip.decompress(
        (tmp_path / "empty.gz").read_bytes()
    ) == b""


def test_read_lines_prefers_uncompressed_file_over_gzip(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        text.read_lines(spark, tmp_path / "a")
    (tmp_path / "a.gz").write_bytes(gzip.compress(b"zipped"))
    (tmp_path / "a").write_text("plain")
    assert collect_rows(text.read_lines(spark, tmp_path / "a")) == [(1, "plain")]


@pytest.mark.parametrize("split_bytes", [1, 7, 50, 10**6])
def test_read_fastq_handles_any_split_size(
    spark, table, many_splits, tmp_path, monkeypatch, split_bytes
):
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    monkeypatch.setattr(raw, "BLOCK_BYTES", 13)
    reads = [(f"r{i} x", "ACGT"[: i % 5], "@+@I"[: i % 5]) for i in range(1, 9)]
    (tmp_path / "plain.fq").write_bytes(fastq_text(reads, "\r\n").rstrip())
    (tmp_path / "parts.fq.gz").mkdir()
    for part_no, part_reads in ((9, reads[:3]), (10, []), (11, reads[3:])):
        (tmp_path / f"parts.fq.gz/part-{part_no}.gz").write_bytes(
            gzip.compress(fastq_text(part_reads[:1]))
            + gzip.compress(fastq_text(part_reads[1:]))
        )
    reads_df = fastq.read_fastq(
        table(
            [("s", f"{tmp_path}/plain.fq", f"file://{tmp_path}/parts.fq.gz")],
            "sample_id string, r1 string, r2 string",
        )
    )
    assert_same_rows(
        reads_df,
        [
            ("s", i, mate, *read, None)
            for i, read in enumerate(reads, 1)
            for mate in (1, 2)
        ],
    )


def test_corrupt_fastq_fails_only_the_affected_sample(spark, tmp_path):
    r1_reads, r2_reads = (
        [(f"r{i}/{mate}", "ACGT" * 30, "I" * 120) for i in range(3)] for mate in (1, 2)
    )
    files = {
        "1.fq": fastq_text(r1_reads),
        "2.fq.gz": gzip.compress(fastq_text(r2_reads)),
        "cut.fq.gz": gzip.compress(fastq_text(r2_reads))[:-9],
        "short.fq": fastq_text(r1_reads) + b"@r3\nAC\n",
        "unframed.fq": fastq_text(r1_reads).replace(b"+", b"-", 1),
        "fewer.fq": fastq_text(r2_reads[1:]),
        "mixed.fq": fastq_text(r2_reads[::-1]),
        **{
            f"run{mate}.fq": fastq_text(
                [(f"RUN1.{i}.{mate}", "ACGT", "IIII") for i in (1, 2)]
            )
            for mate in (1, 2)
        },
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    cases = [
        ("paired,1.fq,2.fq.gz", None),
        ("single,1.fq,", None),
        ("archived,run1.fq,run2.fq", None),
        ("unlike,1.fq,run2.fq", "unpaired"),
        ("absent,none.fq,", "no_reads"),
        ("cut,1.fq,cut.fq.gz", "unpaired"),
        ("short,short.fq,", "malformed"),
        ("unframed,unframed.fq,", "malformed"),
        ("fewer,1.fq,fewer.fq", "unpaired"),
        ("mixed,1.fq,mixed.fq", "out_of_step"),
    ]
    (tmp_path / "sheet.csv").write_text(
        "\n".join(["SampleID,R1,R2", *(row for row, _ in cases)])
    )
    report_df = samples.load_reads(spark, f"{tmp_path}/sheet.csv", f"{tmp_path}/store")
    assert_same_rows(
        report_df.select("sample_id", "fault"),
        [(row.partition(",")[0], fault) for row, fault in cases],
    )
    assert_same_rows(
        report_df.where("file_error IS NOT NULL").select("sample_id"),
        [("absent",), ("cut",), ("short",)],
    )
    assert_same_rows(
        fastq_store(spark, f"{tmp_path}/store")
        .read("reads")
        .groupBy("sample_id")
        .count(),
        [("paired", 6), ("single", 3), ("archived", 4)],
    )


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (
            "SampleID, R1, R2\r\n001, a.fq, b.fq\r\n1,a.fq,  \r\n",
            [(2, "001", "a.fq", "b.fq"), (3, "1", "a.fq", None)],
        ),
        (
            '\ufeffR1,a.note,SampleID\n"x,""y"".fq","two\nlines",s \nshort.fq\n',
            [(2, "s ", 'x,"y".fq', None), (3, None, "short.fq", None)],
        ),
    ],
)
def test_sample_sheet_columns_are_resolved_by_name(spark, tmp_path, content, expected):
    (tmp_path / "sheet.csv").write_bytes(content.encode())
    assert_same_rows(
        sheets.read_sample_sheet(spark, f"{tmp_path}/sheet.csv").select(
            "line_no", "sample_id", "r1", "r2"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "content", ["", "Sample,R1\ns,a.fq\n", "SampleID,R1\ns, \n,a.fq\n"]
)
def test_sample_sheet_without_valid_rows_is_rejected(spark, table, tmp_path, content):
    (tmp_path / "sheet.csv").write_text(content)
    with pytest.raises(InputError, match="sample sheet"):
        samples.load_sample_sheet(
            spark, f"{tmp_path}/sheet.csv", table([], "path string")
        )


def test_discover_samples_handles_hidden_and_empty_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "FOLDERS_PER_VISIT", 2)
    archive = tmp_path / "archive"
    (archive / "a/folder.fq").mkdir(parents=True)
    assert (
        samples.discover_samples(spark, str(archive), f"{tmp_path}/none.csv").isEmpty()
        and not (tmp_path / "none.csv").exists()
    )

    names = """a/A_1_clean.fq.gz a/A_2_clean.fq.gz b/A.fastq.gz a/B_1_clean.fq.gz b/B_2_clean.fq.gz
        a/D.clean.fq.gz a/E.clean.fq a/F_1_clean.fq.gz a/F_2_clean.fq.gz b/F_1_clean.fq.gz
        a/G.fastq a-b/G.fq a/notes.txt a/H.FQ _x/.y/z/.h,1.fq""".split()
    for name in names:
        (archive / name).parent.mkdir(parents=True, exist_ok=True)
        (archive / name).touch()
    samples.discover_samples(spark, str(archive), f"{tmp_path}/sheet.csv")
    assert (tmp_path / "sheet.csv").read_text().replace(
        f"{archive}/", ""
    ).splitlines() == [
        "SampleID,R1,R2",
        '".h,1","_x/.y/z/.h,1.fq",',
        "A,a/A_1_clean.fq.gz,a/A_2_clean.fq.gz",
        "B,a/B_1_clean.fq.gz,",
        "B_2_clean,b/B_2_clean.fq.gz,",
        "D,a/D.clean.fq.gz,",
        "E.clean,a/E.clean.fq,",
        "F,b/F_1_clean.fq.gz,",
        "G,a/G.fastq,",
    ]
    with pytest.raises(InputError):
        listing.list_files(spark, f"{tmp_path}/absent")
