"""Benchmark items inside documents, by a size-partitioned MinHash containment search.

Items are partitioned by their number of five-word shingles.  An item's
signature is its smallest shingle hashes, as many as its partition needs for
this to hold: a document that contains the wanted share of the item's shingles
contains at least one of its signature.  So looking up a document's shingles in
the signatures finds all candidates, however long the document is; each is then
checked by counting the item's shingles in the whole text.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.common import batches, shingle_hashes, word_hashes

ITEMS_PER_BLOCK = 20_000
FILTER_BITS = 20
LEAKS = "doc_id long, item_id long, n_shared long, n_shingles long, containment double"


def signatures(items: list[tuple[int, str | None]], percent: int) -> tuple:
    """The signatures of a block of items, ready for ``contained_items``."""
    kept, where = [], []
    for item_id, text in items:
        own = np.unique(shingle_hashes(word_hashes((text or "").encode())))
        if len(own):
            largest = (1 << len(own).bit_length()) - 1  # of the item's partition
            take = min(len(own), largest * (100 - percent) // 100 + 1)
            where += [(h, len(kept)) for h in own[:take].tolist()]
            kept.append((item_id, own))
    where.sort()
    hashes = np.array([h for h, _ in where], np.uint64)
    maybe = np.zeros(1 << FILTER_BITS, bool)
    maybe[hashes >> np.uint64(64 - FILTER_BITS)] = True
    return kept, hashes, np.array([i for _, i in where], np.int64), maybe


def contained_items(text: bytes, block: tuple, percent: int) -> list[tuple[int, int, int]]:
    """``(item_id, shared shingles, shingles)`` of the block's items that ``text`` contains."""
    items, hashes, owner_of, maybe = block
    found = shingle_hashes(word_hashes(text))
    near = found[maybe[found >> np.uint64(64 - FILTER_BITS)]]
    first, last = np.searchsorted(hashes, near, "left"), np.searchsorted(hashes, near, "right")
    owners = {int(o) for a, b in zip(first, last, strict=True) for o in owner_of[a:b]}
    if not owners:
        return []
    found, out = np.unique(found), []
    for owner in sorted(owners):
        item_id, own = items[owner]
        at = np.minimum(np.searchsorted(found, own), len(found) - 1)
        shared = int((found[at] == own).sum())
        if 100 * shared >= percent * len(own):
            out.append((item_id, shared, len(own)))
    return out


def _blocks(items: DataFrame, percent: int) -> Iterator[tuple]:
    """The items in blocks of bounded size; only one is on the driver at a time."""
    rows = ((r[0], r[1]) for r in items.select("item_id", "text").toLocalIterator())
    while block := list(itertools.islice(rows, ITEMS_PER_BLOCK)):
        yield signatures(block, percent)


def find_leaks(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs of ``docs (doc_id, text)`` and ``items (item_id, text)`` where the document contains the item.

    That is, at least ``percent`` of the item's distinct five-word shingles.
    An item of fewer words is one shingle, which only an equal text has.  Null
    and empty texts contain nothing and are contained in nothing.  Rows
    repeated on either side give repeated pairs.
    """
    spark = docs.sparkSession

    def search(known) -> Callable:
        def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches(rows):
                out = [(doc_id, i, n, of, n / of) for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                       for i, n, of in contained_items(text, known.value, percent)]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)],
                                                     schema=pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("n_shared", pa.int64()), ("n_shingles", pa.int64()), ("containment", pa.float64())]))
        return run

    rows = docs.where("text <> ''").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    found = spark.createDataFrame([], LEAKS)
    for n, block in enumerate(_blocks(items, percent)):
        pairs = rows.mapInArrow(search(spark.sparkContext.broadcast(block)), LEAKS)
        found = found.union(pairs) if n else pairs
    return found


def without_leaks(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that contain no item, with all their columns, in one pass per block of items."""
    def keep(known, at: int) -> Callable:
        def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches(rows):
                clean = [not (t and contained_items(t.encode(), known.value, percent)) for t in batch.column(at).to_pylist()]
                yield batch.filter(pa.array(clean, pa.bool_()))
        return run

    for block in _blocks(items, percent):
        docs = docs.mapInArrow(keep(docs.sparkSession.sparkContext.broadcast(block), docs.columns.index("text")), docs.schema)
    return docs
