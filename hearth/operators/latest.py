"""Latest row per key.

Picking the most recent row per key is done as an aggregation (``max_by``
over a struct) instead of a ``row_number`` window: the aggregation combines
partial results on the map side, so a key holding a large share of the rows
is reduced to one row per input partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    extra: Sequence[Column] = (),
    prefix: str = "",
) -> DataFrame:
    """One row per ``keys``: ``values`` of the row with the greatest ``order``.

    ``order`` is compared left to right; the order columns are added to the
    compared struct's tail of ``values`` so ties break deterministically.
    ``extra`` are further aggregate columns computed over the same groups.
    The value columns come out named ``prefix + name``.
    """
    packed = F.struct(*[F.col(c).alias(c) for c in values])
    ranking = F.struct(*[F.col(c) for c in order])
    latest = F.max_by(packed, ranking).alias("_latest")
    grouped = df.groupBy(*keys).agg(latest, *extra)
    picked = [F.col(f"_latest.{c}").alias(prefix + c) for c in values]
    others = [c for c in grouped.columns if c not in set(keys) | {"_latest"}]
    return grouped.select(*keys, *picked, *others)
