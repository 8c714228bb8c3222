"""Mixing sources to target weights by Sainte-Laguë apportionment.

Every source's words are cut into equal blocks.  The blocks of the whole mix
are handed out by highest quotients, first to sources and then to each
source's shards, which gives whole quotas.  A shard takes its quota as whole
passes over its documents plus a run of blocks in a seeded random order, so
all documents but the two at the ends of the run are taken whole.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hearth.llm.common import SPACES, WORD, n_words

BLOCK_WORDS = 16
SHARD_WORDS = 16_000_000


def capped_targets(sizes: Sequence[float], weights: Sequence[float], share: float = 1.5, most: float = 2.0) -> np.ndarray:
    """``share`` of all sizes split by weight; none above ``most`` times its size, the excess goes on by weight."""
    size, weight = np.asarray(sizes, float), np.asarray(weights, float)
    target, left = np.zeros(len(size)), share * size.sum()
    free = np.ones(len(size), bool)
    while free.any():
        part = left * weight / weight[free].sum()
        over = free & (part > most * size)
        if not over.any():
            target[free] = part[free]
            break
        target[over] = most * size[over]
        left -= target[over].sum()
        free &= ~over
    return target


def apportion(votes: Sequence[float], seats: int, most: Sequence[int] | None = None) -> np.ndarray:
    """``seats`` by Sainte-Laguë: each goes to the highest ``votes / (2 * held + 1)``; ties to the first.

    Equal to rounding ``votes / d`` for the right ``d``; that is searched first
    and only the last few seats are handed out singly.  ``most`` caps a party.
    """
    vote = np.asarray(votes, float)
    cap = np.full(len(vote), np.inf) if most is None else np.asarray(most, float)
    held = np.zeros(len(vote))
    seats = int(min(seats, np.where(vote > 0, cap, 0).sum()))
    if seats <= 0:
        return held.astype(np.int64)
    low, high = 0.0, 2.0 * vote.max() + 1  # divisors that give too many seats, and none
    for _ in range(200):
        mid = (low + high) / 2
        if np.minimum(np.floor(vote / mid + 0.5), cap).sum() > seats:
            low = mid
        else:
            high = mid
    held = np.minimum(np.floor(vote / high + 0.5), cap)
    queue = [(-v / (2 * h + 1), i) for i, (v, h, c) in enumerate(zip(vote, held, cap, strict=True)) if v > 0 and h < c]
    heapq.heapify(queue)
    for _ in range(seats - int(held.sum())):
        _, i = heapq.heappop(queue)
        held[i] += 1
        if held[i] < cap[i]:
            heapq.heappush(queue, (-vote[i] / (2 * held[i] + 1), i))
    return held.astype(np.int64)


def _order(seed: int):
    return F.struct(F.xxhash64(F.lit(seed), "doc_id", F.crc32(F.coalesce("text", F.lit("")))).alias("h"), F.col("doc_id").alias("id"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """For each row of ``docs (doc_id, text, source, ...)``: ``doc_id``, ``source``, the whole ``row``, and what the mix takes of it.

    That is ``size``, ``source_size``, ``target``, ``taken``, ``_full``, ``_from`` and
    ``_to``.  The documents' own columns stay in ``row``, so they may have any names.

    ``taken`` words of a document go into the mix: ``_full`` times the whole
    text and once its words from ``_from`` up to ``_to``.  Weights go round the
    sources in code point order, the null source last.  A source's target is in
    words; what is taken differs from it by about one block.  Documents
    without words (null, empty or blank text) take part with 0.  One row per
    source and shard of 16 million words reaches the driver, no documents.
    An empty table stays empty.
    """
    spark = docs.sparkSession
    sized = docs.select("source", n_words(F.col("text")).alias("size"), _order(seed).alias("at"))
    found = sorted(((r["source"], r["n"]) for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()),
                   key=lambda r: (r[0] is None, r[0] or ""))
    target = capped_targets([n for _, n in found], [weights[i % len(weights)] for i in range(len(found))], share, most)
    sources = [(s, n, float(t), max(1, -(-n // SHARD_WORDS))) for (s, n), t in zip(found, target, strict=True)]
    known = F.broadcast(spark.createDataFrame(sources, "_source string, source_size long, target double, _shards long"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    shard = F.pmod(F.xxhash64("at.h"), F.col("_shards")).alias("shard")

    rows = sized.where("size > 0").join(known, same).select("source", shard, "size", "at")
    shards = rows.groupBy("source", "shard").agg(F.sum("size").alias("n")).collect()
    by_source: dict = {}
    for r in sorted(shards, key=lambda r: r["shard"]):
        by_source.setdefault(r["source"], []).append((r["shard"], r["n"]))
    blocks = apportion(target, round(target.sum() / BLOCK_WORDS), [-(-most * n // BLOCK_WORDS) for _, n in found])
    rng, runs = np.random.default_rng(seed), []
    for (source, _), quota in zip(found, blocks, strict=True):
        own = by_source.get(source, [])
        quotas = apportion([n for _, n in own], int(quota), [-(-most * n // BLOCK_WORDS) for _, n in own])
        for (number, n), q in zip(own, quotas, strict=True):
            words = min(int(q) * BLOCK_WORDS, int(most * n))
            first = int(rng.integers(-(-n // BLOCK_WORDS))) * BLOCK_WORDS
            runs.append((source, number, words // n, first, first + words % n, n))
    plan = F.broadcast(spark.createDataFrame(runs, "_source string, _shard long, full long, lo long, hi long, n long"))

    # Where the run of extra blocks begins and ends, as places in the seeded order.
    along = W.partitionBy("source", "shard").orderBy("at").rowsBetween(W.unboundedPreceding, 0)
    spans = rows.withColumn("end", F.sum("size").over(along)).withColumn("start", F.col("end") - F.col("size"))
    cut = spans.join(plan, same & (F.col("shard") == F.col("_shard")))
    for name, edge in (("a", "lo"), ("b", "hi")):
        place = F.when(F.col(edge) < F.col("n"), F.col(edge)).otherwise(F.col(edge) - F.col("n"))
        inside = (F.col("start") <= place) & (place < F.col("end"))
        cut = cut.withColumn(name, F.when(inside, F.struct("at", (place - F.col("start")).alias("skip"))))
    edges = cut.groupBy("_source", "_shard", "full", "lo", "hi", "n").agg(F.min("a").alias("a"), F.min("b").alias("b"))
    edges = F.broadcast(edges)  # one row per source and shard

    placed = docs.select(F.struct("*").alias("row"), "doc_id", "source", n_words(F.col("text")).alias("size"), _order(seed).alias("_at"))
    placed = placed.join(known, same, "left").drop("_source")
    placed = placed.withColumn("_in", F.pmod(F.xxhash64("_at.h"), F.col("_shards")))
    placed = placed.join(edges, same & (F.col("_in") == F.col("_shard")) & (F.col("size") > 0), "left")
    begins = F.when(F.col("_at") < F.col("a.at"), F.col("size")).when(F.col("_at") == F.col("a.at"), F.col("a.skip")).otherwise(0)
    ends = F.when(F.col("_at") < F.col("b.at"), F.col("size")).when(F.col("_at") == F.col("b.at"), F.col("b.skip")).otherwise(0)
    placed = placed.withColumns({"_x": begins, "_y": ends})  # words before the run's begin and before its end
    wraps, none = F.col("hi") >= F.col("n"), F.col("lo") == F.col("hi")
    # A run past the shard's end goes on at its start: then everything but [_y, _x) is taken.
    placed = placed.withColumns({
        "_full": F.when(F.col("full").isNull(), 0).otherwise(F.col("full")).cast("long"),
        "_from": F.when(F.col("full").isNull() | none, 0).otherwise(F.col("_x")).cast("long"),
        "_to": F.when(F.col("full").isNull() | none, 0).when(wraps, F.col("size") + F.col("_y"))
        .otherwise(F.col("_y")).cast("long"),
    })
    taken = F.col("_full") * F.col("size") + F.greatest(F.col("_to") - F.col("_from"), F.lit(0))
    return placed.withColumn("taken", taken.cast("long")).select(
        "doc_id", "source", "row", "size", F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"), "taken", "_full", "_from", "_to")


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The rows of the mix: each document as often as it is taken, with its own columns.

    Where the mix takes a part of a text, ``text`` holds that part with its
    own white space; a part that runs over the text's end comes as two rows.
    """
    size, begin, end = F.col("size"), F.col("_from"), F.col("_to")
    whole = F.col("_full") + (end - begin == size).cast("long") * (size > 0).cast("long")
    part = lambda a, b: F.struct(a.cast("int").alias("a"), b.cast("int").alias("b"))
    pieces = F.when((end - begin == size) | (end <= begin), F.array().cast("array<struct<a:int,b:int>>")).otherwise(
        F.filter(F.array(part(begin, F.least(end, size)), part(F.lit(0), end - size)), lambda p: p["b"] > p["a"]))
    copies = F.transform(F.sequence(F.lit(1), whole), lambda _: part(F.lit(0), F.lit(-1)))
    rows = mixed.withColumn("_piece", F.explode(F.concat(F.when(whole > 0, copies).otherwise(F.array()), pieces)))
    words = F.regexp_extract_all("row.text", F.lit(f"({WORD}(?:{SPACES})?)"))
    piece = F.array_join(F.slice(words, F.col("_piece.a") + 1, F.col("_piece.b") - F.col("_piece.a")), "")
    text = F.when(F.col("_piece.b") < 0, F.col("row.text")).otherwise(piece)
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in mixed.schema["row"].dataType.names])
