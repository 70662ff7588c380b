"""Synthetic documents and pure-Python reference helpers for word tokenization."""

import random
import re
import string

from tests.worlds import make_arrow_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for their own columns.
CONFLICTING_COLUMNS = "row key size copies score kept group version lines words count n_lines n_tokens block seed content".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ne ru sa to vé wi zu ba de fi go".split()


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng, n_words):
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def edge_case_documents(long_words=30_000):
    """Return ``(doc_id, text)`` rows with nulls, blanks, unusual whitespace, a very long text, and duplicate rows and ids."""
    rng = random.Random(0)
    duplicate_text = random_text(rng, 40)
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\x0b\x0c\r"),
        (904, "one"),
        (905, "ÉCOLE École x 😀😀 a\x00b c \x1c d\r\n<e> ▁ 漢字"),
        (906, "\n".join(random_text(rng, 50) for _ in range(long_words // 50))),
        (907, duplicate_text),
        (907, duplicate_text),
        (908, random_text(rng, 30)),
        (908, random_text(rng, 30)),
        (None, random_text(rng, 30)),
        (None, None),
        (-(2**63), random_text(rng, 12)),
    ]


def make_dataframe(spark, rows, schema="doc_id bigint, text string"):
    """Create a multi-partition DataFrame with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    padded_rows = [(*row, *CONFLICTING_COLUMNS) for row in rows]
    return spark.createDataFrame(
        make_arrow_table(padded_rows, f"{schema}, {extra_schema}")
    ).repartition(3)
