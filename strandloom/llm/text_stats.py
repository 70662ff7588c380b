"""Integer text statistics, computed with Spark built-in functions and no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandloom.functions.columns import prevent_inlining
from strandloom.llm.words import WORD_PATTERN, null_to_empty, split_words

REPEAT_WINDOW = 5

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
)

# (numerator, denominator) for each ratio. Ratios are scaled by 1000.
RATIOS = {
    "chars_per_1000_words": ("word_chars", "n_words"),
    "symbols_per_1000_words": ("n_symbols", "n_words"),
    "repeats_per_1000_words": ("n_repeat_words", "n_words"),
    "distinct_per_1000_words": ("n_distinct_words", "n_words"),
    "lines_per_1000_words": ("n_lines", "n_words"),
    "dups_per_1000_lines": ("n_dup_lines", "n_lines"),
}

_NON_SYMBOL_PATTERN = "[^#*$%&|<>]+"


def _word_windows(words: Column) -> Column:
    """Return the text of each sliding window of ``REPEAT_WINDOW`` words."""
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    return F.transform(
        first_words,
        lambda word, i: F.concat_ws(
            " ", word, *(words[i + offset] for offset in range(1, REPEAT_WINDOW))
        ),
    )


def _sort_if_repeated(windows: Column) -> Column:
    """Sort windows with their positions so duplicates are adjacent. Skip the sort and return null if all are distinct."""
    indexed = F.transform(
        windows,
        lambda text, pos: F.struct(F.hash(text), text.alias("text"), pos.alias("at")),
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(indexed)
    )


def _duplicate_window_positions(sorted_windows: Column) -> Column:
    """Return the start positions of duplicated windows, in ascending order."""

    def is_duplicate(window: Column, i: Column) -> Column:
        return (window.text == F.get(sorted_windows, i - 1).text) | (
            window.text == F.get(sorted_windows, i + 1).text
        )

    return F.sort_array(F.filter(sorted_windows, is_duplicate)["at"])


def _count_covered_words(positions: Column) -> Column:
    """Count the words covered by windows starting at ``positions``, which must be in ascending order."""
    increments = F.transform(
        positions,
        lambda pos, i: F.least(pos - F.get(positions, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.coalesce(
        F.aggregate(increments, F.lit(0), lambda acc, x: acc + x), F.lit(0)
    )


def text_stats(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``COUNTS`` and ``RATIOS`` of ``text`` for each row of ``docs``.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts the characters ``#*$%&|<>``. Only
    lines containing a word are counted, and a line is a duplicate if it equals an earlier one. ``n_repeat_words``
    counts the words covered by five-word windows that occur more than once in the text. All statistics are 0
    for null or empty text. Other columns are ignored.
    """
    text = null_to_empty("text")
    tokenized_df = docs.select(
        "doc_id", text.alias("text"), prevent_inlining(split_words(text)).alias("words")
    ).withColumn(
        "lines",
        prevent_inlining(
            F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
        ),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.length(F.regexp_replace("text", _NON_SYMBOL_PATTERN, "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_repeat_words": _count_covered_words(F.col("places")),
    }
    ratios = {
        name: F.expr(f"1000 * {num} div greatest({denom}, 1)")
        for name, (num, denom) in RATIOS.items()
    }
    return (
        tokenized_df.withColumn(
            "windows", prevent_inlining(_word_windows(F.col("words")))
        )
        .withColumn("ordered", prevent_inlining(_sort_if_repeated(F.col("windows"))))
        .withColumn(
            "places", prevent_inlining(_duplicate_window_positions(F.col("ordered")))
        )
        .select("doc_id", *(counts[name].cast("bigint").alias(name) for name in COUNTS))
        .withColumns(ratios)
    )
