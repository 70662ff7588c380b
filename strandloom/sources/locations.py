"""Resolve file paths listed in sample sheets and manifests."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from strandloom.storage import Storage


def resolve_relative_path(
    spark: SparkSession, base_file: str, path_column: str
) -> Column:
    """Return ``path_column`` as absolute paths, resolving relative ones against the folder of ``base_file``."""
    storage = Storage(spark)
    folder = storage.qualified(base_file).rpartition("/")[0]
    root = storage.qualified("/").removesuffix("/")
    raw_path = F.col(path_column)
    prefix = (
        F.when(raw_path.rlike("^[A-Za-z][A-Za-z0-9+.-]*:/"), "")
        .when(raw_path.startswith("/"), root)
        .otherwise(f"{folder}/")
    )
    return F.concat(prefix, raw_path)
