"""Column expressions for the GFF3 attributes field: semicolon-separated ``key=value`` pairs."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from strandloom.functions.columns import Expression, to_column


def get_attribute(attributes: Expression, key: str) -> Column:
    """Return the first value of an attribute without decoding it, or null if absent."""
    values = F.regexp_extract_all(
        to_column(attributes), F.lit(f"(?:\\A|;){re.escape(key)}=([^;]*)"), 1
    )
    return F.get(values, 0)


def percent_decode(text: Expression) -> Column:
    """Decode ``%XX`` escapes once, as UTF-8. Unlike URL decoding, this preserves ``+`` and unescaped ``%``."""
    escaped = F.regexp_replace(to_column(text), "%(?![0-9A-Fa-f]{2})", "%25")
    # Java emits a single U+FFFD for a three-byte encoded surrogate; Unicode recommends one per byte.
    escaped = F.regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF")
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def attribute_map(attributes: Expression) -> Column:
    """Parse attributes into a map with decoded values, keeping the first value for duplicate keys."""

    def build_map(items: Column) -> Column:
        keys = F.array_distinct(items["keys"])
        values = F.transform(
            keys,
            lambda key: F.get(
                items["values"], F.array_position(items["keys"], key).cast("int") - 1
            ),
        )
        return F.map_from_arrays(
            keys, F.transform(values, lambda value: percent_decode(value))
        )

    pattern = F.lit(r"(?:\A|;)([^;=]*)=([^;]*)")
    parsed = F.struct(
        F.regexp_extract_all(to_column(attributes), pattern, 1).alias("keys"),
        F.regexp_extract_all(to_column(attributes), pattern, 2).alias("values"),
    )
    # Wrap in a single-element array so the text is parsed once instead of once per key.
    return F.transform(F.array(parsed), build_map)[0]
