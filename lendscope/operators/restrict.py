"""Restrict a frame to a value that is either a literal or an earlier result.

Questions chain: the poorest region's country picks the loans, whose top
sector picks the lenders. Passing the earlier answer as a one-row DataFrame
keeps the whole chain one lazy plan: the answer joins the big table,
and nothing is collected to the driver on the way.
A literal string becomes a plain filter that Parquet can push down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Value = str | DataFrame


def restrict(df: DataFrame, column: str, value: Value) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals ``value`` exactly.

    ``value`` is a string, or a DataFrame of at most one row (for example a
    top-1 result) whose first column holds the value. More rows work too:
    Spark broadcasts them only if they prove small.
    """
    if isinstance(value, DataFrame):
        key = value.select(F.col(value.columns[0]).alias(column)).where(F.col(column).isNotNull())
        return df.join(key, on=column, how="left_semi")
    return df.where(F.col(column) == F.lit(value))


def restrict_pair(df: DataFrame, columns: tuple[str, str], values: DataFrame) -> DataFrame:
    """Rows of ``df`` matching the (at most one-row) ``values`` on two columns."""
    a, b = columns
    key = values.select(
        F.col(values.columns[0]).alias(a), F.col(values.columns[1]).alias(b)
    ).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    return df.join(key, on=[a, b], how="left_semi")
