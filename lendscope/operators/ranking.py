"""Deterministic top-k and ranking building blocks.

Every ranking here has a total order: the caller's measure first, then
explicit tie-breakers, with nulls last in secondary keys. Answers therefore
never depend on how the input happens to be partitioned.

Two shapes are used, chosen for how they scale:

* ``top_rows`` orders the whole frame and keeps ``k`` rows. Spark plans
  ``orderBy().limit(k)`` as ``TakeOrderedAndProject``: every task keeps only
  its own best ``k`` rows, so no full sort or full shuffle happens.
* ``top_per_group`` keeps the best row of each group with a ``min`` over a
  struct sort key. That is an ordinary aggregate, so each task pre-reduces
  its rows to one per group before the shuffle; a group holding a third of
  all rows never lands whole in one task, as it would under a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An order spec is a column name (ascending) or a (column, "asc"|"desc") pair.
OrderSpec = str | tuple[str, str]


def _parse(spec: OrderSpec) -> tuple[str, bool]:
    if isinstance(spec, str):
        return spec, False
    name, direction = spec
    if direction not in ("asc", "desc"):
        raise ValueError(f"unknown direction {direction!r}")
    return name, direction == "desc"


def sort_columns(specs: Sequence[OrderSpec]) -> list[Column]:
    """Sort expressions with nulls last in either direction."""
    out = []
    for spec in specs:
        name, desc = _parse(spec)
        out.append(F.col(name).desc_nulls_last() if desc else F.col(name).asc_nulls_last())
    return out


def top_rows(df: DataFrame, order: Sequence[OrderSpec], k: int = 1) -> DataFrame:
    """The first ``k`` rows of ``df`` in the given total order."""
    return df.orderBy(*sort_columns(order)).limit(k)


def _ascending_key(df: DataFrame, spec: OrderSpec, i: int) -> list[Column]:
    """Struct fields that make ``min`` pick the first row of ``spec``'s order."""
    name, desc = _parse(spec)
    col = F.col(name)
    null_flag = col.isNull().alias(f"_null{i}")
    if not desc:
        return [null_flag, col.alias(f"_key{i}")]
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        value = -col.cast("long")
    elif isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        # NaN sorts above every number, so descending it comes first.
        value = F.when(F.isnan(col), F.lit(float("-inf"))).otherwise(-col.cast("double"))
    else:
        raise TypeError(f"descending group order needs a numeric column, got {name}: {dtype}")
    return [null_flag, value.alias(f"_key{i}")]


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[OrderSpec],
    payload: Sequence[str],
) -> DataFrame:
    """The best row of every ``keys`` group, by ``order``; returns keys + payload."""
    parts: list[Column] = []
    for i, spec in enumerate(order):
        parts.extend(_ascending_key(df, spec, i))
    parts.extend(F.col(p).alias(p) for p in payload)
    best = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def rank_rows(
    df: DataFrame, order: Sequence[OrderSpec], name: str, where: Column | None = None
) -> DataFrame:
    """Add a 1-based position column over an already aggregated frame.

    The window has no partition key, so the frame is numbered in one task:
    meant for frames with one row per country or sector (hundreds of rows),
    never for raw loan rows. Rows failing ``where`` get a null position and
    come after the ranked ones.
    """
    if where is None:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*sort_columns(order))))
    ranked_first = [(~where).asc()] + sort_columns(order)
    return df.withColumn(
        name,
        F.when(where, F.row_number().over(Window.orderBy(*ranked_first))),
    )


def usable_number(col: str) -> Column:
    """True for values that can be ranked: neither null nor NaN."""
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))
