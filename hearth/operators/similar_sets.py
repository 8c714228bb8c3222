"""Join of sets that have much in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def similar_sets(df: DataFrame, key: str, member: str, least: tuple[int, int], shared: int = 1) -> DataFrame:
    """Pairs ``a < b`` of keys whose sets of members share at least ``shared`` and the fraction ``least`` of their union.

    ``least`` is a numerator and a denominator, compared exactly.  Repeated rows
    don't matter; null keys and members are left out.

    Members are ordered from rare to common.  Sets that are similar enough must
    meet in the first part of that order, so only those parts are joined, and only
    with sets of a fitting size.  A member in very many sets comes last and is
    rarely joined at all.  The pairs found are then counted in full.
    """
    top, bottom = least
    rows = df.select(F.col(key).alias("k"), F.col(member).alias("m")).where("k is not null and m is not null").distinct()
    common = rows.groupBy("m").agg(F.count("*").alias("n_sets"))
    rows = rows.join(common, "m")
    sets = rows.groupBy("k").agg(F.array_sort(F.collect_list(F.struct("n_sets", "m"))).alias("s")).select(
        "k", F.col("s.m").alias("members"), F.size("s").cast("long").alias("n")).where(F.col("n") >= shared)
    needed = F.greatest(F.lit(shared), F.ceil(F.col("n") * top / bottom))
    first = sets.select("k", "n", F.explode(F.slice("members", 1, (F.col("n") - needed + 1).cast("int"))).alias("m"))
    a, b = (first.select("m", F.col("k").alias(x), F.col("n").alias(f"n_{x}")) for x in "ab")
    fits = (F.col("n_a") * bottom >= F.col("n_b") * top) & (F.col("n_b") * bottom >= F.col("n_a") * top)
    pairs = a.join(b, "m").where((F.col("a") < F.col("b")) & fits).select("a", "b").distinct()
    for x in "ab":
        pairs = pairs.join(sets.select(F.col("k").alias(x), F.col("members").alias(f"members_{x}")), x)
    pairs = pairs.select("a", "b", F.size(F.array_intersect("members_a", "members_b")).cast("long").alias("n_shared"),
                         (F.size("members_a") + F.size("members_b")).alias("both"))
    union = F.col("both") - F.col("n_shared")
    return pairs.where((F.col("n_shared") >= shared) & (F.col("n_shared") * bottom >= union * top)).select(
        "a", "b", "n_shared", (F.col("n_shared") / union).alias("similarity"))
