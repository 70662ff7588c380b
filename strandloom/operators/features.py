"""Parse numbered GFF3 lines into typed gene model features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.execution import prepare_for_skew_join
from strandloom.functions.columns import columns, prevent_inlining
from strandloom.functions.gff import get_attribute, attribute_map

_DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_COORDINATE_PATTERN = r"r'\A[0-9]{1,18}\z'"
_MALFORMED_REASON_SQL = f"""CASE WHEN size(fields) != 9 THEN 'field_count'
                   WHEN NOT (fields[3] RLIKE {_COORDINATE_PATTERN} AND fields[4] RLIKE {_COORDINATE_PATTERN}) THEN 'bad_coordinate'
                   WHEN NOT bigint(fields[3]) BETWEEN 1 AND bigint(fields[4]) THEN 'bad_range' END"""


def filter_gff(lines: DataFrame, chrom: str) -> DataFrame:
    """Keep one chromosome's records, the region headers that mention it, and all other ``#`` lines."""
    line = F.col("line")
    is_relevant_header = line.startswith("#") & (
        ~line.startswith("##sequence-region") | line.contains(chrom)
    )
    return lines.where(is_relevant_header | line.startswith(f"{chrom}\t"))


def _records(lines: DataFrame) -> DataFrame:
    """Split non-comment, non-blank lines into ``fields`` and record any validation error in ``defect``."""
    records = lines.where(~F.col("line").startswith("#") & F.col("line").rlike(r"\S"))
    return records.withColumn(
        "fields", prevent_inlining(F.split("line", "\t"))
    ).withColumn("defect", F.expr(_MALFORMED_REASON_SQL))


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the feature lines that fail validation, with the failure ``reason``."""
    return (
        _records(lines)
        .where("defect IS NOT NULL")
        .selectExpr("line_no", "defect AS reason", "line")
    )


def parse_features(lines: DataFrame) -> DataFrame:
    """Parse valid feature lines into half-open intervals, keeping ``id`` and the other fields as raw strings."""
    return (
        _records(lines)
        .where("defect IS NULL")
        .selectExpr(
            "line_no",
            "fields[0] AS seqid",
            "fields[1] AS source",
            "fields[2] AS type",
            "try_cast(fields[3] AS bigint) - 1 AS start_pos",
            "try_cast(fields[4] AS bigint) AS end_pos",
            "fields[5] AS score",
            "fields[6] AS strand",
            "fields[7] AS phase",
            "fields[8] AS attributes",
            "concat(fields[0], ':', fields[3], '-', fields[4]) AS locus",
        )
        .withColumn("id", get_attribute("attributes", "ID"))
    )


def cast_feature_fields(features: DataFrame) -> DataFrame:
    """Cast feature fields to their types and decode the attributes into ``attrs``.

    ``feature_id`` is the GFF ID, with the locus appended if the ID is missing or duplicated.
    """
    duplicate_ids = (
        features.where("id IS NOT NULL").groupBy("id").count().where("count > 1")
    )
    return features.join(prepare_for_skew_join(duplicate_ids), "id", "left").select(
        "line_no",
        F.expr(
            "if(id IS NULL OR count > 1, concat_ws('', id, '@', locus), id) AS feature_id"
        ),
        "seqid",
        "source",
        "type",
        "start_pos",
        "end_pos",
        F.when(
            F.col("score").rlike(_DECIMAL_PATTERN), F.col("score").try_cast("double")
        ).alias("score"),
        *columns(
            "if(strand IN ('+', '-'), strand, NULL) AS strand",
            "if(phase IN ('0', '1', '2'), int(phase), NULL) AS phase",
        ),
        attribute_map("attributes").alias("attrs"),
    )
