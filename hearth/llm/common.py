"""Helpers shared by the text operators: stored intermediates and word hashes.

Words are runs of bytes other than space and the controls 0x09-0x0D, with
A-Z lower-cased; that is what ``bytes.lower().split()`` gives for UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.session import work_dir

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
PIECE_BYTES = 4 << 20

_rng = np.random.default_rng(20240229)
_BYTE_VALUE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]  # A-Z count as a-z
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
_PLACE = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Stores intermediates like ``stored``, and frees their disk once they are used.

    The files of the shuffles that made an intermediate are removed as soon as
    it is written.
    """

    SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.made: dict[str, DataFrame] = {}

    def store(self, df: DataFrame, label: str) -> DataFrame:
        before = self.spark.conf.get(self.SETTING, None)
        self.spark.conf.set(self.SETTING, "true")
        path = work_dir(self.spark, label)
        try:
            df.write.parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(self.SETTING)
            else:
                self.spark.conf.set(self.SETTING, before)
        self.made[path] = self.spark.read.schema(df.schema).parquet(path)
        return self.made[path]

    def clear(self) -> None:
        """Empties everything stored so far; it can't be read afterwards."""
        for path, df in self.made.items():
            self.spark.createDataFrame([], df.schema).coalesce(1).write.mode("overwrite").parquet(path)
        self.made.clear()


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def without_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id and text hash are in ``rejected (doc_id, text_hash)``.

    Null ids match null ids.  The documents' own columns may have any names.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    gone = rejected.select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.col("text_hash") == F.col("gone_hash"))
    return rows.join(gone, same, "left_anti").select("row.*")


def n_words(text: Column) -> Column:
    """Number of words of a text; null counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _inverse_powers(n: int) -> np.ndarray:
    """``base ** -i`` and, implied by it, positions that cancel out of a word's hash."""
    have = _powers.get("inverse")
    if have is None or len(have) < n:
        size = max(n, 1 << 16)
        _powers["forward"] = np.multiply.accumulate(
            np.concatenate([np.ones(1, np.uint64), np.full(size - 1, _BASE, np.uint64)]))
        _powers["inverse"] = np.multiply.accumulate(
            np.concatenate([np.ones(1, np.uint64), np.full(size - 1, pow(_BASE, -1, 1 << 64), np.uint64)]))
    return _powers["inverse"]


def _piece_hashes(data: np.ndarray) -> np.ndarray:
    inverse = _inverse_powers(len(data) + 1)
    space = _IS_SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).view(np.int8)))
    starts, ends = edge[0::2], edge[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _powers["forward"][: len(data)], out=total[1:])
    return mix64((total[ends] - total[starts]) * inverse[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash for each word of ``text``, in order.

    Long texts are hashed in pieces that end at white space, so the memory in
    use doesn't grow with the text's length beyond its hashes.
    """
    if len(text) <= PIECE_BYTES:
        return _piece_hashes(np.frombuffer(text, np.uint8))
    out, at = [], 0
    data = np.frombuffer(text, np.uint8)
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        while end < len(data) and not _IS_SPACE[data[end]]:
            end += 1
        out.append(_piece_hashes(data[at:end]))
        at = end
    return np.concatenate(out)


def shingle_hashes(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Hashes of all runs of ``width`` words; of a shorter text, its whole sequence as one."""
    n = len(words)
    if n == 0:
        return np.zeros(0, np.uint64)
    take = min(n, width)
    total = np.full(n - take + 1, take, np.uint64)
    for j in range(take):
        total += words[j: n - take + 1 + j] * _PLACE[j]
    return mix64(total)


def batches(rows: Iterator[pa.RecordBatch], size: int = 512) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut into smaller ones, to bound what a task holds at once."""
    for batch in rows:
        for at in range(0, batch.num_rows, size):
            yield batch.slice(at, size)
