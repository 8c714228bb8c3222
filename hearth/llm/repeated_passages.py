"""Passages that repeat across documents, found by content-defined chunking.

A gear hash rolls over each text's bytes and cuts a chunk where its top bits
are zero.  The cuts depend on the last 32 bytes only, so text inserted before a
passage shifts its chunks but doesn't change them.  Chunks are compared by
digest; the document with the lowest id keeps a chunk, later ones repeat it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hearth.llm.common import _IS_SPACE, batches, stored

MIN_BYTES, MAX_BYTES, CUT_BITS = 16, 128, 5
PIECE = 1 << 22
WORD_CHARS = 8  # characters that count as a word where there is little white space
GEAR = np.random.default_rng(32).integers(0, 1 << 32, 256, dtype=np.uint32)
CHUNKS = "doc_id long, text_hash long, start long, n_bytes int, n_words int, n_chars int, digest long"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling hash after each byte: each byte's gear shifted by its distance, over 32 bytes."""
    total = GEAR[data]
    for step in (1, 2, 4, 8, 16):
        shifted = total[:-step] << np.uint32(step)
        total = total.copy()
        total[step:] += shifted
    return total


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where the chunks of ``data`` end: at the hash's cuts, within the size limits, between characters."""
    marks = []
    for at in range(0, len(data), PIECE):
        lead = min(at, 31)
        hashes = gear_hashes(data[at - lead: at + PIECE])[lead:]
        marks.append(np.flatnonzero(hashes >> np.uint32(32 - CUT_BITS) == 0) + at + 1)
    found = np.concatenate(marks) if marks else np.zeros(0, np.int64)
    inside = np.append((data & 0xC0) == 0x80, False)
    for _ in range(3):
        found = found + inside[found]
    ends, last = [], 0
    for cut in [*found.tolist(), len(data)]:
        while cut - last > MAX_BYTES:
            last += MAX_BYTES
            while inside[last]:
                last += 1
            ends.append(last)
        if cut - last >= MIN_BYTES or cut == len(data) > last:
            ends.append(cut)
            last = cut
    return ends


def _chunks(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches(rows):
        out: list[list] = [[], [], [], [], [], [], []]
        for doc_id, text_hash, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = np.frombuffer(text, np.uint8)
            ends = np.array(chunk_ends(data), np.int64)
            if not len(ends):
                continue
            starts = np.concatenate(([0], ends[:-1]))
            space = _IS_SPACE[data]
            begins = ~space
            begins[1:] &= space[:-1]
            digests = [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            for column, value in zip(out, (np.full(len(ends), doc_id), np.full(len(ends), text_hash), starts, ends - starts,
                                           np.add.reduceat(begins, starts, dtype=np.int64),
                                           np.add.reduceat((data & 0xC0) != 0x80, starts, dtype=np.int64), np.array(digests, np.uint64).view(np.int64)), strict=True):
                column.append(value)
        if out[0]:
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), k) for c, k in zip(out, kinds, strict=True)],
                                             names=["doc_id", "text_hash", "start", "n_bytes", "n_words", "n_chars", "digest"])


def repeated_passages(docs: DataFrame, min_words: int = 16) -> DataFrame:
    """A row for each passage of ``docs (doc_id, text)`` that a document with a lower id also has.

    ``doc_id, kept_doc_id, start, n_bytes, n_words, text_hash``: the passage
    begins at byte ``start`` of the text with that hash, and ``kept_doc_id`` is
    the lowest id that has one of its chunks.  Since a chunk may reach over a
    passage's edge, a passage comes up to about 20 words short; ``min_words``
    counts what is left, so it lets common single lines pass.  Scripts without
    spaces have few words: there, eight characters count as one.  Rows repeated
    under one id aren't repeats of another document and come once.  Null or
    empty texts and null ids have no passages.
    """
    rows = docs.where("doc_id is not null and text <> ''").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    chunks = stored(rows.mapInArrow(_chunks, CHUNKS), "chunks")
    shared = chunks.groupBy("digest").agg(F.min("doc_id").alias("kept"), F.max("doc_id").alias("last")).where("kept < last")
    again = chunks.join(stored(shared.select("digest", "kept"), "shared-chunks"), "digest").where("doc_id > kept")
    along = W.partitionBy("doc_id", "text_hash").orderBy("start")
    again = again.withColumn("before", F.lag(F.col("start") + F.col("n_bytes")).over(along)).withColumn("twin", F.lag("start").over(along))
    again = again.where("twin is null or twin <> start")
    begins = F.when(F.col("before") == F.col("start"), 0).otherwise(1)
    again = again.withColumn("run", F.sum(begins).over(along.rowsBetween(W.unboundedPreceding, 0)))
    return again.groupBy("doc_id", "text_hash", "run").agg(
        F.min("kept").alias("kept_doc_id"), F.min("start").alias("start"), F.sum("n_bytes").alias("n_bytes"), F.sum("n_words").alias("n_words"), F.sum("n_chars").alias("n_chars"),
    ).where((F.col("n_words") >= min_words) | (F.col("n_chars") >= min_words * WORD_CHARS)).select("doc_id", "kept_doc_id", "start", "n_bytes", "n_words", "text_hash")


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the listed passages cut out of their texts."""
    spans = passages.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.sort_array(F.collect_list(F.struct("start", "n_bytes"))).alias("_cut"))
    rows = docs.join(spans, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    data, cut = F.col("text").cast("binary"), F.col("_cut")
    ends = F.transform(cut, lambda s: s["start"] + s["n_bytes"])
    starts = F.concat(F.transform(cut, lambda s: s["start"]), F.array(F.octet_length("text").cast("long")))
    keep = F.zip_with(F.concat(F.array(F.lit(0).cast("long")), ends), starts,
                      lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")).cast("string"))
    text = F.when(cut.isNull(), F.col("text")).otherwise(F.array_join(keep, ""))
    return rows.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])
