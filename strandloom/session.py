"""Spark session builder with recommended settings. The jobs also work with any other session."""

from pyspark.sql import SparkSession

from strandloom.execution import SKEW_SETTINGS

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **SKEW_SETTINGS,
    # Enlarge the codegen cache: jobs have many short stages, and iterative jobs repeat them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The jobs add no classes at runtime, and artifact class lookups slow down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("strandloom").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
