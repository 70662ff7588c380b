"""Column helpers shared by the other expression modules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def to_column(expression: Expression) -> Column:
    """Convert a column name or SQL expression to a Column. Columns are returned unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, as required by ``agg``."""
    return [F.expr(expression) for expression in expressions]


def prevent_inlining(expression: Expression) -> Column:
    """Evaluate an expression once, at this point in the plan. Must be a top-level column of ``select``.

    The optimizer inlines a regular column's definition where it is used, including in every filter on it.
    It cannot inline through a generator, so this wraps the value in a single-row ``explode``.
    """
    return F.explode(F.array(to_column(expression)))


def to_tsv_line(*fields: Expression, missing: str = ".") -> Column:
    """Join fields with tabs, replacing nulls with ``missing``."""
    return F.array_join(
        F.array(*(to_column(field).cast("string") for field in fields)), "\t", missing
    )
