"""High-level entry points that take ``(spark, tables_dir)`` and return a DataFrame.

``tables_dir`` is a folder containing the input tables listed in ``sources.tables``. Entry points that also
write files take an ``out_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""

# Default reference genome for coordinates and gene models.
REFERENCE = "ref"
