"""Documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

A parity-sketch join.  Shingles are XORed into the segments of a sketch, each
into the one its hash names.  Two sketches differ in at most as many segments as
there are shingles in one set only, so sets that are similar enough must agree
in some segments: that is what the join looks for.  Sizes are cut into bands, in
which the number of segments follows from how far similar sets can differ.

Only components are wanted, so a large group of near copies is joined to a few of
its members first.  Pairs are enumerated only across what that leaves apart, and
only where texts share the rarest of their shingles.

Sets of over 160 shingles are sketched by a sample picked by hash, the same for
all documents of a band.  Its size allows for five standard deviations: a pair
at the threshold is missed with a probability below one in a million.  All pairs
are verified on the whole texts.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hearth.llm.common import batches, mix64, shingle_hashes, stored, without_rows, word_hashes
from hearth.llm.components import connected

SAMPLE = 160
DEVIATIONS = 5.0
LEADS = 4  # members of its group that a document is joined to first
FILTER_BITS = 23


# The smallest sizes of the bands: similar sets lie in the same or in neighbouring bands.
EDGES = [1]
while EDGES[-1] < 1 << 40:
    EDGES.append(EDGES[-1] * 5 // 4 + 1)


def band_shape(band: int, size: int = 1 << 41) -> tuple[int, int, int]:
    """Of pairs whose smaller set is in ``band``: sampling limit out of 2**32, shingles that may differ, segments.

    ``size`` is that of one of the sets, if it is known.
    """
    low, high = EDGES[band], EDGES[band + 1] - 1
    apart, rate = min(high, size) // 4, min(1.0, SAMPLE / low)  # |A - B| + |B - A| <= (|A| + |B|) / 9
    if rate < 1:
        apart = min(apart, math.ceil(rate * apart + DEVIATIONS * math.sqrt(rate * (1 - rate) * apart)))
    # Small sets get segments to spare: shingles that share one could hide that the sets are similar.
    return round(rate * (1 << 32)), apart, max(apart * 17 // 10 + 3, 1024 if high < 16 else 64)


def sketches(shingles: np.ndarray) -> list[tuple[int, int, np.ndarray, bytes]]:
    """For each band that a set can find partners in: band, keys that any partner shares, keys, and the parity of the shingles on each of 2,048 bits."""
    n, out = len(shingles), []
    own = bisect_right(EDGES, n) - 1
    for band in (own, own - 1):
        if n < 4 or band < own and 4 * n > 5 * (EDGES[own] - 1):
            continue
        limit, _, segments = band_shape(band)
        part = shingles if limit >= 1 << 32 else shingles[(shingles & np.uint64(0xFFFFFFFF)) < limit]
        place = ((part >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        order = np.argsort(place, kind="stable")
        place, part = place[order], mix64(part[order] + np.uint64(band))
        starts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1]))) if len(place) else np.zeros(0, np.int64)
        parity = np.bitwise_xor.reduceat(part, starts) if len(starts) else part
        bits = np.packbits(np.bincount((part >> np.uint64(53)).astype(np.int64), minlength=2048).astype(np.uint8) & 1)
        keys = mix64(parity + place[starts] * np.uint64(0x9E3779B97F4A7C15))
        out.append((band, len(starts) - band_shape(band, min(n, EDGES[band + 1] - 1))[1], keys, bits.tobytes()))
    return out


SKETCHES = "doc_id long, text_hash long, n_shingles long, node long, first boolean, band int, least int, keys array<long>, bits binary"


def _sketch_rows(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches(rows):
        out: list[list] = [[] for _ in range(9)]
        for doc_id, text_hash, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            own = np.unique(shingle_hashes(word_hashes(text or b"")))
            node = np.uint64(xxhash.xxh3_64_intdigest(own)).view(np.int64).item() if len(own) else None
            for i, (band, least, keys, digest) in enumerate(sketches(own) or [(-1, 0, np.zeros(0, np.uint64), b"")]):
                for column, value in zip(out, (doc_id, text_hash, len(own), node, i == 0, band, least, keys, digest), strict=True):
                    column.append(value)
        offsets = np.concatenate(([0], np.cumsum([len(k) for k in out[7]]))).astype(np.int32)
        keys = pa.ListArray.from_arrays(offsets, np.concatenate([*out[7], np.zeros(0, np.uint64)]).view(np.int64))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.int32(), None, pa.binary())
        yield pa.RecordBatch.from_arrays([keys if k is None else pa.array(c, k) for c, k in zip(out, kinds, strict=True)],
                                         names=["doc_id", "text_hash", "n_shingles", "node", "first", "band", "least", "keys", "bits"])


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))


def _plausible(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """The ``pairs (a, b, band)`` whose sketches differ in no more bits than similar sets may differ in shingles."""
    side = lambda name: known.select(F.col("node").alias(name), "band", F.col("bits").alias(f"{name}_bits"))
    both = pairs.join(side("a"), ["a", "band"]).join(side("b"), ["b", "band"])

    def near(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, 4096):
            band, x, y = (batch.column(c).to_pylist() for c in ("band", "a_bits", "b_bits"))
            apart = np.bitwise_count(np.frombuffer(b"".join(x), np.uint64) ^ np.frombuffer(b"".join(y), np.uint64)).reshape(len(x), -1).sum(1)
            keep = apart <= [band_shape(b)[1] for b in band]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "band", "a_bits", "b_bits").mapInArrow(near, "a long, b long").distinct()


def _shingle_sets(nodes: DataFrame, docs: DataFrame, base: DataFrame) -> DataFrame:
    """``node, shingles`` for the ``nodes (node)``: the hashes of the text's distinct shingles, in rising order."""
    chosen = base.join(nodes.distinct(), "node").groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("row"))
    chosen = stored(chosen.select("node", F.xxhash64("row.doc_id", "row.text_hash").alias("row")), "near-rows")
    # A filter of fixed size spares most other texts the shuffle; it lets through what is wanted and some more.
    bit = F.pmod("row", F.lit(1 << FILTER_BITS))
    marks = chosen.groupBy(F.shiftright(bit, 6).cast("int").alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(row, {1 << FILTER_BITS}) & 63 as int))")).alias("bits")).collect()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for at, bits in marks:
        table[at] = bits
    known = docs.sparkSession.sparkContext.broadcast(np.unpackbits(table.view(np.uint8), bitorder="little").astype(bool))

    def maybe(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            yield batch.filter(pa.array(known.value[batch.column("row").to_numpy() & ((1 << FILTER_BITS) - 1)]))

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, 256):
            sets = [np.unique(shingle_hashes(word_hashes(text))).view(np.int64) for text in batch.column("text").to_pylist()]
            ends = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
            sets = pa.ListArray.from_arrays(ends, np.concatenate([*sets, np.zeros(0, np.int64)]))
            yield pa.record_batch([batch.column("node"), sets], names=["node", "shingles"])

    texts = _rows(docs).select(F.xxhash64("doc_id", "text_hash").alias("row"), "text").mapInArrow(maybe, "row long, text binary")
    texts = texts.join(chosen, "row").dropDuplicates(["node"]).select("node", "text")
    return stored(texts.mapInArrow(cut, "node long, shingles array<long>"), "near-sets")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs (a, b)`` of nodes whose shingle sets are similar enough."""

    def similar(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, 256):
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                shared = len(np.intersect1d(x.values.to_numpy(), y.values.to_numpy(), assume_unique=True))
                keep.append(100 * shared >= 80 * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name, shingles: sets.select(F.col("node").alias(name), F.col("shingles").alias(shingles))
    pairs = pairs.repartition(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a", "b")
    both = pairs.join(side("b", "y"), "b").join(side("a", "x"), "a").select("a", "b", "x", "y")
    return stored(both.mapInArrow(similar, "a long, b long"), "near-links")


def _sharing_enough(shared: DataFrame, known: DataFrame) -> DataFrame:
    """The rows ``(key, band, node, ...)`` of nodes that have as many shared keys as any partner must share.

    A text that only quotes what many others quote has too few, and drops out.
    """
    count = shared.groupBy("node", "band").agg(F.count("*").alias("n_keys"))
    return shared.join(count.join(known.select("node", "band", "least"), ["node", "band"]).where("n_keys >= least"), ["node", "band"])


def _unsettled(shared: DataFrame, groups: DataFrame, known: DataFrame) -> DataFrame:
    """Nodes ``(node, grp)`` that share as many keys with other groups as a partner there must share."""
    rows = shared.join(groups, "node", "left").select("key", "band", "node", F.coalesce("component", "node").alias("grp"))
    several = rows.select("key", "grp").distinct().groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    rows = _sharing_enough(stored(rows.join(several, "key"), "split-keys"), known)
    return stored(rows.select("node", "grp").distinct(), "unsettled")


def _rare_shingles(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Where similar sets of different groups must meet: ``s, grp, node, n, own, place``.

    Shingles are ordered from rare to common.  A set's first ``own`` ones are in no
    other group, and only take up places.  Of the others, those up to a fifth of
    the set are listed, as a partner has at least four fifths of it.
    """
    rows = nodes.join(sets, "node").select("grp", "node", F.size("shingles").alias("n"), F.explode("shingles").alias("s"))
    common = rows.select("s", "grp").distinct().groupBy("s").agg(F.count("*").alias("n_groups")).where("n_groups > 1")
    rows = rows.join(common, "s")
    of_node = W.partitionBy("node")
    rows = rows.withColumn("own", F.col("n") - F.count("*").over(of_node))
    rows = rows.withColumn("place", F.col("own") + F.row_number().over(of_node.orderBy("n_groups", "s")))
    return stored(rows.where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * 4 / 5) + 1).drop("n_groups"), "rare-shingles")


def _between_groups(rare: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` that join whole groups: for each shingle, the set with the least of its own, and each group's best."""
    best = rare.groupBy("s", "grp").agg(F.min(F.struct((F.col("own") / F.col("n")).alias("share"), "node")).alias("best"))
    lead = best.groupBy("s").agg(F.min("best").alias("lead"))
    pairs = best.join(lead, "s").where("best.node <> lead.node").select(
        F.least("best.node", "lead.node").alias("a"), F.greatest("best.node", "lead.node").alias("b"))
    return pairs.distinct()


def _size_class(n: Column) -> Column:
    return F.floor(F.ln(n) * 50).cast("int")  # each 2% wide


def _across(rare: DataFrame, groups: DataFrame) -> DataFrame:
    """All pairs ``(a, b)`` of sets in different groups that may be similar, by their shingles in ``rare``.

    ``x`` and ``y`` share at least 4/9 of both sizes' sum.  So they meet at a shingle
    that has no more places before it, in either, than that leaves to differ in.
    The place in the larger set limits how large the smaller one may be: sets meet
    by shingle and by the smaller one's size class.
    """
    rows = rare.drop("grp").join(groups, "node", "left").withColumn("grp", F.coalesce("component", "node")).drop("component")
    several = rows.select("s", "grp").distinct().groupBy("s").agg(F.count("*").alias("n_groups")).where("n_groups > 1").select("s")
    rows = rows.join(several, "s")
    small = rows.where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * 8 / 9) + 1).withColumn("size_class", _size_class(F.col("n")))
    most = F.least(F.col("n"), F.floor((F.col("n") - F.col("place") + 1) * 9 / 4) - F.col("n"))
    least = F.ceil(F.col("n") * 4 / 5)
    large = rows.withColumn("most", most).where(F.col("most") >= least).withColumn(
        "size_class", F.explode(F.sequence(_size_class(least), _size_class(F.col("most")))))
    small, large = stored(small.select("s", "size_class", "grp", "node"), "smaller-sets"), stored(large.select("s", "size_class", "grp", "node"), "larger-sets")
    # First which groups meet, so that a large group isn't compared with itself.
    key = ["s", "size_class"]
    sides = small.select(*key, F.col("grp").alias("g")).distinct().join(large.select(*key, F.col("grp").alias("h")).distinct(), key).where("g <> h")
    found = sides.join(small.select(*key, F.col("grp").alias("g"), F.col("node").alias("x")), [*key, "g"])
    found = found.join(large.select(*key, F.col("grp").alias("h"), F.col("node").alias("y")), [*key, "h"])
    return found.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, text_hash`` for every row of ``docs (doc_id, text)``.

    ``component_id`` is the lowest id that links lead to.  Texts of under five
    words are one shingle.  Null and empty texts have none and stay alone, as
    their own component.  Rows repeated under one id are one document.
    """
    sketched = stored(_rows(docs).mapInArrow(_sketch_rows, SKETCHES), "sketches")
    base = sketched.where("first").select("doc_id", "text_hash", "n_shingles", "node")
    keys = sketched.where("band >= 0").select(F.explode("keys").alias("key"), "band", "node")
    shared = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last").select("key")
    shared = stored(keys.join(stored(shared, "shared-segments"), "key").distinct(), "segments-of-nodes")
    known = stored(sketched.where("band >= 0").select("node", "band", "least", "bits").join(
        shared.select("node").distinct(), "node", "left_semi").dropDuplicates(["node", "band"]), "known-sketches")

    shared = stored(_sharing_enough(shared, known).drop("n_keys", "least"), "partners-segments")
    # The lead of a segment is who shares most with all others: of near copies, the one nearest to their common text.
    ties = shared.join(shared.groupBy("key").agg(F.count("*").alias("n")), "key").groupBy("node", "band").agg(F.sum("n").alias("ties"))
    leads = shared.join(ties, ["node", "band"]).groupBy("key").agg(F.max(F.struct("ties", "node")).alias("lead"))
    leads = shared.join(leads.select("key", "lead.node").withColumnRenamed("node", "lead"), "key").where("node <> lead")
    leads = leads.groupBy(F.col("lead").alias("a"), F.col("node").alias("b"), "band").agg(F.count("*").alias("n"))
    rank = F.row_number().over(W.partitionBy("b").orderBy(F.desc("n"), "a", "band"))
    leads = leads.withColumn("rank", rank).where(F.col("rank") <= LEADS).select("a", "b", "band")
    leads = stored(_plausible(leads, known), "near-pairs")
    links = _verified(leads, _shingle_sets(leads.select(F.explode(F.array("a", "b")).alias("node")), docs, base))
    rest = _unsettled(shared, connected(links), known)
    sets = _shingle_sets(rest.select("node"), docs, base)
    rare = _rare_shingles(rest, sets)
    links = links.union(_verified(_between_groups(rare), sets))
    links = links.union(_verified(_across(rare, connected(links)), sets))

    rows = base.join(connected(links), "node", "left").withColumn("grp", F.coalesce("component", "node"))
    lowest = rows.where("grp is not null").groupBy("grp").agg(F.min("doc_id").alias("lowest"), F.count("*").alias("n")).where("n > 1")
    return rows.join(lowest.drop("n"), "grp", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"), "text_hash")


def keep_first(docs: DataFrame) -> DataFrame:
    """``docs`` with only the row of the lowest id of each group; rows without text stay."""
    groups = near_duplicate_groups(docs)
    gone = groups.where("doc_id <> component_id or doc_id is null and component_id is not null")
    return without_rows(docs, gone)
