"""Column expressions for parsing sample ids from file names and building file names from ids."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from strandloom.functions.columns import Expression, to_column

# File naming conventions used by sequencing providers.
FIRST_MATE_SUFFIX = "_1_clean.fq.gz"
SECOND_MATE_SUFFIX = "_2_clean.fq.gz"
FASTQ_SUFFIXES = (".fq.gz", ".fastq.gz", ".fq", ".fastq")
# Suffixes stripped from a single-end file name to get its sample id: once each, in this order.
STRIPPED_SUFFIXES = (".fastq.gz", ".fq.gz", ".fastq", ".clean", ".fq")

MAX_SAFE_NAME_LENGTH = 60


def file_name(path: Expression) -> Column:
    """Return the basename of a path."""
    return F.substring_index(to_column(path), "/", -1)


def file_dir(path: Expression) -> Column:
    """Return the directory part of a path, including the trailing slash."""
    return F.left(
        to_column(path), F.length(to_column(path)) - F.length(file_name(path))
    )


def path_sort_key(path: Expression) -> Column:
    """Return a sort key that compares paths by component, so that ``a/x`` precedes ``a-b/x``."""
    return F.split(to_column(path), "/")


def is_fastq(name: Expression) -> Column:
    """Check whether a file name has a FASTQ extension (case-sensitive)."""
    return to_column(name).rlike(f"({'|'.join(map(re.escape, FASTQ_SUFFIXES))})\\z")


def paired_end_sample_id(name: Expression) -> Column:
    """Extract the sample id from an R1 file name, or return null for any other name."""
    pattern = f"(?s)\\A(.+){re.escape(FIRST_MATE_SUFFIX)}\\z"
    return F.nullif(F.regexp_extract(to_column(name), pattern, 1), F.lit(""))


def mate_path(path: Expression) -> Column:
    """Return the expected R2 path for an R1 file, in the same directory."""
    return F.concat(
        file_dir(path),
        F.replace(file_name(path), F.lit(FIRST_MATE_SUFFIX), F.lit(SECOND_MATE_SUFFIX)),
    )


def single_end_sample_id(name: Expression) -> Column:
    """Extract a single-end file's sample id: ``D.clean.fq.gz`` gives ``D``, ``D.clean.fq`` gives ``D.clean``."""
    stripped = to_column(name)
    for suffix in STRIPPED_SUFFIXES:
        stripped = F.regexp_replace(stripped, f"{re.escape(suffix)}\\z", "")
    return stripped


def sample_prefix(name: Expression) -> Column:
    """Return the part of a file name or sample id before the first mate marker or extension.

    Mate files, files that resolve to the same sample id, and the id itself all share this prefix.
    """
    return F.regexp_replace(
        to_column(name), r"(?s)(_[12]_clean|\.fq|\.fastq|\.clean).*", ""
    )


def safe_name(name: str) -> Column:
    """Build a unique, portable file name from any string, such as a sample id or a genome name.

    The result is percent-encoded, never empty or hidden, and ends in an MD5 digest if truncated.
    """
    encoded = f"replace(replace(url_encode({name}), '+', '%20'), '*', '%2A')"
    escaped = f"regexp_replace(regexp_replace({encoded}, '^[.]', '%2E'), '^_', '%5F')"
    return F.expr(f"""CASE WHEN {name} = '' THEN '~'
                 WHEN length({escaped}) > {MAX_SAFE_NAME_LENGTH} THEN concat(left({escaped}, 24), '~', md5({name}))
                 ELSE {escaped} END""")
