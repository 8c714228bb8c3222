"""Resharding with the least data moved.

Given how many bytes each old shard holds and how many each new one may hold,
a minimum-cost flow says how many bytes go from which shard to which.  The
flow is solved on the driver over shards, never over rows.  Each old shard's
rows have a fixed order, largest first, and the flow cuts that order into
ranges; a row's new shard follows from the range it lies in, so only shards
that give or receive a range have to be rewritten.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

ROWS_PER_WINDOW = 1_000_000


def solve_transfers(sizes: list[int], capacities: list[int], cost: np.ndarray | None = None) -> np.ndarray:
    """Bytes to send from old shard i to new shard j, at the least total cost.

    By default a byte costs 1 to move and nothing to stay (i = j).  Augments
    along shortest paths of the residual graph until all bytes are placed.
    """
    supply, room = np.array(sizes, np.int64), np.array(capacities, np.int64)
    if supply.sum() > room.sum():
        raise ValueError("the new shards hold less than the old ones")
    if cost is None:
        cost = (np.arange(len(supply))[:, None] != np.arange(len(room))[None, :])
    cost = np.asarray(cost, float)
    flow = np.zeros(cost.shape, np.int64)
    while supply.any():
        near = np.where(supply > 0, 0.0, np.inf)
        came = np.full(len(supply), -1)
        far, source = np.full(len(room), np.inf), np.full(len(room), -1)
        while True:
            through = near[:, None] + cost
            nearer = through.min(0) < far - 1e-9  # ties keep their path, which so has no loops
            far[nearer], source[nearer] = through.min(0)[nearer], through.argmin(0)[nearer]
            back = np.where(flow > 0, far[None, :] - cost, np.inf)
            better = back.min(1) < near - 1e-9
            if not better.any():
                break
            near[better], came[better] = back.min(1)[better], back.argmin(1)[better]
        j = int(np.where(room > 0, far, np.inf).argmin())
        path, i = [(int(source[j]), j)], int(source[j])
        while came[i] >= 0:
            path.append((int(source[came[i]]), int(came[i])))
            i = path[-1][0]
        lent = [flow[path[k][0], path[k + 1][1]] for k in range(len(path) - 1)]
        amount = min([supply[i], room[j], *lent])
        for k, (s, t) in enumerate(path):
            flow[s, t] += amount
            if k + 1 < len(path):
                flow[s, path[k + 1][1]] -= amount
        supply[i] -= amount
        room[j] -= amount
    return flow


def equal_capacities(total: int, shards: int) -> list[int]:
    return [total // shards + (i < total % shards) for i in range(shards)]


def _place(size: Column, doc_id: Column, digest: Column, parts: int) -> Column:
    """A row's place in its old shard: by size class, spread over ``parts``, then by size."""
    return F.struct(
        (-F.floor(F.log2(size + 1))).alias("kind"), F.pmod(F.xxhash64(doc_id), F.lit(parts)).alias("part"),
        (-size).alias("less"), digest.alias("digest"), doc_id.alias("id"))


def resharded(df: DataFrame, old: Column, size: Column, doc_id: Column, digest: Column, shards: int, out: str = "shard") -> DataFrame:
    """``df`` with its rows' new shards, 0 to ``shards`` - 1, as column ``out``.

    New shards hold equal numbers of bytes, but for half a small row at each
    cut.  ``old`` is a shard number from 0; null counts as 0.  Rows that agree
    in size, digest and id share a place and so a shard.  An empty table stays
    empty.  A column already named ``out`` is replaced; others may have any names.
    """
    spark = df.sparkSession
    old = F.coalesce(old, F.lit(0)).cast("int")
    parts = max(1, -(-df.count() // ROWS_PER_WINDOW))
    place = _place(size, doc_id, digest, parts)
    rows = df.select(old.alias("old"), size.alias("size"), place.alias("at"))
    bins = rows.groupBy("old", "at.kind", "at.part").agg(F.sum("size").alias("bytes"))
    before = W.partitionBy("old").orderBy("kind", "part").rowsBetween(W.unboundedPreceding, -1)
    bins = bins.select("old", "kind", "part", "bytes", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base"))
    held = {r["old"]: r["n"] for r in bins.groupBy("old").agg(F.sum("bytes").alias("n")).collect()}
    sizes = [held.get(i, 0) for i in range(max([*held, shards - 1]) + 1)]
    ranges = []
    for i, row in enumerate(solve_transfers(sizes, equal_capacities(sum(sizes), shards))):
        order = sorted(range(shards), key=lambda j: (j != i, j))  # what stays comes first
        edge = np.cumsum([row[j] for j in order])
        ranges += [(i, int(e - row[j]), int(e), j) for j, e in zip(order, edge, strict=True) if row[j]]
    ranges = F.broadcast(spark.createDataFrame(ranges, "old int, lo long, hi long, shard int"))
    inside = W.partitionBy("old", "kind", "part").orderBy("at").rowsBetween(W.unboundedPreceding, 0)
    placed = (
        rows.select("*", "at.kind", "at.part").join(bins.drop("bytes"), ["old", "kind", "part"])
        .withColumn("middle", F.col("base") + F.sum("size").over(inside) - F.col("size") / 2)
        .join(ranges, "old").where("middle >= lo and middle < hi")
    )
    # The first place of each range, at most one for every pair of shards.
    cuts = placed.groupBy("old", "shard").agg(F.min("at").alias("at"))
    cuts = cuts.groupBy(F.col("old").alias("_old")).agg(F.collect_list(F.struct("at", "shard")).alias("_cuts"))
    kept = df.select(F.struct("*").alias("row"), old.alias("_from"), place.alias("_at")).join(F.broadcast(cuts), F.col("_from") == F.col("_old"))
    last = F.array_max(F.filter("_cuts", lambda c: c["at"] <= F.col("_at")))
    kept = kept.select("row", last["shard"].alias("_new"))
    return kept.select(*[F.col("row")[c].alias(c) for c in df.columns if c != out], F.col("_new").alias(out))


def with_slots(df: DataFrame, shard: str = "shard", by: str = "doc_id", slot: str = "slot") -> DataFrame:
    """Adds each row's number within its shard, from 0 without gaps.

    Rows are numbered in parts of a shard, shifted by the sizes of the parts
    before, so that no task sorts a whole shard of a large table.
    """
    parts = max(1, -(-df.count() // ROWS_PER_WINDOW))
    cut = df.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(parts)))
    counts = cut.groupBy(shard, "_part").agg(F.count("*").alias("_n"))
    before = W.partitionBy(shard).orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    base = counts.select(shard, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    order = W.partitionBy(shard, "_part").orderBy(by)
    return (
        cut.withColumn("_row", F.row_number().over(order)).join(base, [shard, "_part"])
        .withColumn(slot, (F.col("_base") + F.col("_row") - 1).cast("long")).drop("_part", "_row", "_base")
    )


def byte_size(text: Column) -> Column:
    """What a row takes in a shard: the text's UTF-8 bytes and 8 for its id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``docs (doc_id, text, ...)`` with a new ``shard``, from folders by a hash of the text.

    Equal texts start in the same folder and stay together unless the folder
    is too full.
    """
    crc = F.crc32(F.coalesce("text", F.lit("")))
    return resharded(docs, F.pmod(crc, F.lit(shards)), byte_size(F.col("text")), F.col("doc_id"), crc, shards)


def reshard_files(spark: SparkSession, folders: dict[int, str], shards: int, path: str) -> dict[int, str]:
    """Moves stored documents into ``shards`` equal shards and rewrites only the shards that change.

    ``folders`` names the Parquet folder of each old shard, with ``doc_id`` and
    ``text``.  Changed shards are written below ``path``.  Returns the folder of
    each new shard that holds rows; one that gains and loses nothing keeps its
    folder.  Old folders are left alone, so readers can go on until they switch.
    """
    stored_docs = reduce(DataFrame.unionByName, [spark.read.parquet(f).withColumn("_was", F.lit(i)) for i, f in sorted(folders.items())])
    crc = F.crc32(F.coalesce("text", F.lit("")))
    placed = resharded(stored_docs, F.col("_was"), byte_size(F.col("text")), F.col("doc_id"), crc, shards)
    moves = [tuple(r) for r in placed.select("_was", "shard").distinct().collect()]  # at most one for every pair of shards
    changed = {s for move in moves if move[0] != move[1] for s in move}
    if changed:
        placed.where(F.col("shard").isin(*changed)).drop("_was").write.partitionBy("shard").parquet(path)
    return {new: f"{path}/shard={new}" if new in changed else folders[new] for new in sorted({new for _, new in moves})}
