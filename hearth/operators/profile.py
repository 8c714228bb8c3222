"""Column profiles and value counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.operators.joins import share_of_total

# Sketch size for approximate distinct counts: 2^14 registers, about 0.8%
# standard error; small sets are kept as exact coupon lists.
HLL_LG_K = 14
# Longer texts are compared by their SHA-256.
LONGEST_TEXT = 64


def _as_text(df: DataFrame, c: str):
    # Casting to text is injective for the integer, string and timestamp
    # columns profiled here, so distinct texts are distinct values.
    return F.col(c).cast("string")


def _short(value: Column) -> Column:
    """A long text's hash in its place: equal for equal texts, and quick to move."""
    return F.when(F.length(value) > LONGEST_TEXT, F.sha2(value, 256)).otherwise(value)


def profile_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: row count, null count, exact distinct non-null count, null share.

    The table is unpivoted to (column, value) pairs and reduced with two
    aggregations; the first combines repeated values on the map side, so a
    value held by most rows costs one row per partition in the shuffle.
    """
    cols = list(cols or df.columns)
    pairs = df.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), _short(_as_text(df, c)).alias("value"))
                for i, c in enumerate(cols)
            ])
        ).alias("p")
    ).select("p.*")
    per_value = pairs.groupBy("pos", "column_name", "value").agg(F.count("*").alias("cnt"))
    out = per_value.groupBy("pos", "column_name").agg(
        F.sum("cnt").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("cnt"))), F.lit(0)).cast("bigint").alias("n_nulls"),
        F.count("value").alias("n_distinct"),
    )
    return out.select(
        "column_name",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        "n_nulls",
        "n_distinct",
        (F.col("n_nulls") / F.col("n_rows")).alias("null_share"),
    )


def profile_columns_approx(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: exact row and null counts, sketch-based distinct count.

    One pass, no shuffle of the data: every column gets an HLL sketch in a
    single global aggregation, merged across partitions.
    """
    cols = list(cols or df.columns)
    aggs = [F.count("*").alias("n_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"nulls_{i}"))
        # The sketch ignores empty strings; a fixed prefix keeps empty text a value.
        keyed = F.concat(F.lit("v"), _as_text(df, c))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(keyed, HLL_LG_K)).alias(f"nd_{i}"))
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("n_rows").alias("n_rows"),
                F.col(f"nulls_{i}").alias("n_nulls"),
                F.coalesce(F.col(f"nd_{i}"), F.lit(0)).cast("bigint").alias("n_distinct_approx"),
            )
            for i, c in enumerate(cols)
        ])
    )
    return wide.select(rows.alias("r")).select("r.*")


def value_counts(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """Count and share of each value of ``col``; null is a value of its own."""
    name = alias or col
    counts = df.groupBy(F.col(col).alias(name)).agg(F.count("*").alias("n"))
    return counts.select(name, "n", share_of_total("n", counts).alias("share"))
