"""Connected components of a distributed edge list.

Alternates the two star operations of Kiveris et al. (2014): every node's
larger neighbours are linked to its smallest one, then its smaller ones.  The
graph turns into stars whose centres are the components' smallest nodes, in a
number of rounds that grows with the logarithm of the longest path.  All steps
are joins and aggregations; no part of the graph reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centre = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(centre, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    centre = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(centre, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(centre.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node of ``edges (a, b)``.

    The component is its smallest node, which itself is listed too.  Edges
    with a null end are left out; loops only name their node; no edges give
    no rows.
    """
    known = edges.select("a", "b").dropna()
    links = stored(known.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:  # until a round changes nothing
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        links = stored(_small_star(_large_star(links)), "links")
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    joined = links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
    loops = known.where("a = b").select(F.col("a").alias("node")).distinct().join(joined, "node", "left_anti")
    return joined.union(loops.select("node", F.col("node").alias("component")))
