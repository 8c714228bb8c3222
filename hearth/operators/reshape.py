"""Reshaping: wide to long, long to wide, and subtotal cubes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str, value: str) -> DataFrame:
    """Wide to long: one row per id row and column; nulls are kept."""
    return df.unpivot(list(ids), list(cols), name, value)


def pivot_counts(
    df: DataFrame,
    index: Sequence[str],
    col: str,
    values: dict[str, str],
    other: str | None = None,
    total: str | None = None,
) -> DataFrame:
    """Long to wide counts over an explicit value list, in one aggregation.

    ``values`` maps each value of ``col`` to its output column name.  Empty
    cells are null, not 0.  ``other`` counts the remaining values (null
    included) and ``total`` every row of the group.
    """
    c = F.col(col)
    aggs = [F.sum(F.when(c == v, 1)).cast("bigint").alias(name) for v, name in values.items()]
    if other:
        known = c.isin(list(values))
        aggs.append(F.sum(F.when(c.isNull() | ~known, 1)).cast("bigint").alias(other))
    if total:
        aggs.append(F.count("*").alias(total))
    return df.groupBy(*index).agg(*aggs)


def summary_cube(
    df: DataFrame, dims: Sequence[str], aggs: Sequence[Column], kind: str, level: str
) -> DataFrame:
    """Aggregates for every subtotal level of ``dims`` with a grouping level column.

    ``kind`` is ``"rollup"`` (hierarchical subtotals and a grand total) or
    ``"cube"`` (all subsets).  ``level`` is the grouping id: a bit per
    dimension, highest bit first, set when that dimension is rolled up, so a
    genuine null is kept apart from a rolled-up one.
    """
    grouped = df.rollup(*dims) if kind == "rollup" else df.cube(*dims)
    return grouped.agg(*aggs, F.grouping_id(*dims).cast("int").alias(level))
