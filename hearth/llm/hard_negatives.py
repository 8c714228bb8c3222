"""Hard negatives: rows of another label that score nearly as high as a positive.

A row's score is its inner product with an anchor.  Vectors are stored with the
mean and the standard deviation of each of their segments.  Over a segment of
length ``l``, the inner product of two vectors lies within ``l * mean * mean``
plus or minus ``l * deviation * deviation``.  Summed over segments, that bounds a
score from few numbers.  Pairs whose bounds miss the scores in demand are dropped
with one long segment, the others are bounded again with shorter ones, and only
what is left is scored exactly.  Bounds decide what is skipped, never the result.

Anchors and rows are dealt into a grid of cells.  Each cell compares its anchors
with its rows and returns the best few, which are then ranked over all cells: no
task and no broadcast grows with the table.

Components are integers, ``floor(scale * x)``.  Scores are then exact, and equal
however sums are ordered, while they stay below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.common import batches, stored

SEGMENTS = (1, 4, 16)  # at each level, from coarse to fine
CELL_ANCHORS, CELL_ROWS, LEAST_CELL_ROWS = 8_192, 65_536, 1_024
TILE_PAIRS = 1 << 21
# A level that drops a smaller share of the pairs is skipped in the rest of its cell.
WORTHWHILE = 0.05
INDEX = "id long, label long, vector array<int>, means array<double>, deviations array<double>"
FOUND = "anchor_id long, demand int, id long, score long"


def _matrix(column: pa.Array | pa.ChunkedArray, fill: float = 0.0) -> np.ndarray:
    """Lists as the rows of a matrix; ``fill`` ends the shorter ones."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.full((len(lengths), lengths.max(initial=0)), fill)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _lists(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(matrix.ravel()))


def _by_length(table: pa.RecordBatch | pa.Table) -> dict:
    """The rows by the length of their vectors; only equal lengths can be compared."""
    lengths = pc.list_value_length(table["vector"])
    return {n: table.filter(pc.equal(lengths, n)) for n in pc.unique(lengths).to_pylist()}


def _summaries(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's means and deviations in the shortest segments; zeros fill the last one."""
    length = -(-vectors.shape[1] // SEGMENTS[-1])
    parts = np.zeros((len(vectors), SEGMENTS[-1] * length))
    parts[:, : vectors.shape[1]] = vectors
    parts = parts.reshape(len(vectors), SEGMENTS[-1], length)
    return parts.mean(2), parts.std(2)


def _joined(means: np.ndarray, deviations: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Summaries of fewer, longer segments, from those of the shortest."""
    shape = (len(means), segments, -1)
    means, squares = means.reshape(shape), (deviations**2).reshape(shape)
    return means.mean(2), np.sqrt(squares.mean(2) + means.var(2))


def index_vectors(df: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256) -> DataFrame:
    """One row for each id: its integer vector and the summaries of its segments.

    Rows take no part if their id, label or vector is null, if the vector is
    empty, or if a component is null or not finite.  Of rows that repeat an id,
    the smallest counts.  Other columns, whatever their names, are left out.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf"))
    rows = df.select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"))
    rows = rows.where("id is not null and label is not null and size(vector) > 0").where(~F.exists("vector", bad))
    rows = rows.select("id", "label", F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*")

    def summarise(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(found, 4096):
            for part in _by_length(batch).values():
                means, deviations = _summaries(_matrix(part["vector"]))
                yield pa.record_batch([*part.columns, _lists(means), _lists(deviations)],
                                      names=["id", "label", "vector", "means", "deviations"])

    return rows.mapInArrow(summarise, INDEX)


def _possible(a: list, b: list, width: int, low: np.ndarray, high: np.ndarray, alive: np.ndarray, skipped: set) -> np.ndarray:
    """The pairs that may score from ``low`` to ``high``, by ever shorter segments."""
    padded = -(-width // SEGMENTS[-1]) * SEGMENTS[-1]
    for segments, (mean_a, dev_a), (mean_b, dev_b) in zip(SEGMENTS, a, b):
        if segments in skipped:
            continue
        middle, spread = mean_a @ mean_b.T * (padded / segments), dev_a @ dev_b.T * (padded / segments)
        spread += 1e-6 * (1 + np.abs(middle) + spread)  # covers rounding
        left = alive & (middle + spread >= low[:, None]) & (middle - spread <= high[:, None])
        if left.sum() > (1 - WORTHWHILE) * alive.sum():
            skipped.add(segments)
        alive = left
    return alive


def _exact(a: np.ndarray, b: np.ndarray, alive: np.ndarray) -> np.ndarray:
    """Scores of the pairs left, and NaN for the others."""
    if alive.mean() > 0.1:  # a product of whole matrices is the faster way
        return np.where(alive, a @ b.T, np.nan)
    out = np.full(alive.shape, np.nan)
    at, to = np.nonzero(alive)
    for i in range(0, len(at), 1 << 16):
        x, y = at[i: i + (1 << 16)], to[i: i + (1 << 16)]
        out[x, y] = np.einsum("ij,ij->i", a[x], b[y])
    return out


def _search(anchors: pa.Table, rows: pa.Table, same_label: bool, k: int) -> pa.Table:
    """The ``k`` best ``rows`` for each range of scores that an anchor demands."""
    low, high = _matrix(anchors["lows"], np.inf), _matrix(anchors["highs"])
    a, b = _matrix(anchors["vector"]), _matrix(rows["vector"])
    levels_a, levels_b = ([_joined(_matrix(t["means"]), _matrix(t["deviations"]), s) for s in SEGMENTS] for t in (anchors, rows))
    anchor_ids, anchor_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    n_demands = low.shape[1]
    skipped: set[int] = set()
    demand, found, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    step = max(1, TILE_PAIRS // len(a))
    for at in range(0, len(b), step):
        t = slice(at, at + step)
        alive = ((labels[t] == anchor_labels[:, None]) == same_label) & (ids[t] != anchor_ids[:, None])
        alive = _possible(levels_a, [(m[t], d[t]) for m, d in levels_b], a.shape[1], low.min(1), high.max(1), alive, skipped)
        scores = _exact(a, b[t], alive)
        for j in range(n_demands):
            wanted = (scores >= low[:, j, None]) & (scores <= high[:, j, None])
            if wanted.sum() > 4 * k * len(a) and wanted.shape[1] > k:
                ranked = np.where(wanted, scores, -np.inf)
                wanted &= ranked >= np.partition(ranked, -k, axis=1)[:, -k, None]  # keeps ties
            x, y = np.nonzero(wanted)
            demand = np.concatenate([demand, x * n_demands + j])
            found, score = np.concatenate([found, ids[t][y]]), np.concatenate([score, scores[x, y]])
        order = np.lexsort((found, -score, demand))
        demand, found, score = demand[order], found[order], score[order]
        rank = np.arange(len(demand)) - np.searchsorted(demand, demand)
        last = rank == k - 1  # from now on, others must score as high
        low.reshape(-1)[demand[last]] = score[last]
        demand, found, score = demand[rank < k], found[rank < k], score[rank < k]
    return pa.table([pa.array(anchor_ids[demand // n_demands]), pa.array((demand % n_demands).astype(np.int32)),
                     pa.array(found), pa.array(score.astype(np.int64))], names=["anchor_id", "demand", "id", "score"])


def best_matches(anchors: DataFrame, index: DataFrame, same_label: bool, k: int) -> DataFrame:
    """For each range of scores that an anchor demands, the ``k`` best rows of ``index`` in it.

    ``anchors`` are rows of the index with arrays ``lows`` and ``highs``, the ends
    of the ranges, both included.  Rows of the anchor's label count, or all the
    others.  Equal scores rank by id; ``rank`` starts at 1.
    """
    n_anchors, n_rows = anchors.count(), index.count()
    down = max(1, -(-n_anchors // CELL_ANCHORS))
    most = min(2 * index.sparkSession.sparkContext.defaultParallelism, n_rows // LEAST_CELL_ROWS)
    across = max(1, -(-n_rows // CELL_ROWS), most)
    place = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = anchors.select(*[F.col(c).alias(c) for c in anchors.columns])  # new columns: both sides stem from the index
    left = left.withColumn("down", place(down)).withColumn("across", every(across))
    right = index.withColumn("across", place(across)).withColumn("down", every(down))

    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = _by_length(rows)
        found = [_search(part, rows[n], same_label, k) for n, part in _by_length(anchors).items() if n in rows]
        return pa.concat_tables(found) if found else pa.table({f: pa.array([], t) for f, t in (
            ("anchor_id", pa.int64()), ("demand", pa.int32()), ("id", pa.int64()), ("score", pa.int64()))})

    cells = left.groupBy("down", "across").cogroup(right.groupBy("down", "across")).applyInArrow(compare, FOUND)
    order = Window.partitionBy("anchor_id", "demand").orderBy(F.desc("score"), "id")
    return cells.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(index: DataFrame, anchor: str, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """Up to ``negatives`` rows for each anchor and each of its ``positives`` best rows of the same label.

    ``index`` comes from :func:`index_vectors`; rows that meet the condition
    ``anchor`` are anchors.  Negatives have another label and score ``least`` to
    ``most`` percent of the positive.  Higher scores come first, equal ones by id.
    Anchors without positives and positives without negatives give no row.
    """
    index = stored(index, "vector_index")
    anchors = index.where(anchor)
    whole = anchors.withColumns({"lows": F.array(F.lit(float("-inf"))), "highs": F.array(F.lit(float("inf")))})
    best = stored(best_matches(whole, index, True, positives), "positives").select(
        "anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    ends = F.array_sort(F.collect_list(F.struct("place", (F.ceil(F.col("positive_score") * least / 100)).cast("double").alias("low"),
                                                (F.floor(F.col("positive_score") * most / 100)).cast("double").alias("high"))))
    demands = best.groupBy(F.col("anchor_id").alias("id")).agg(ends.alias("e")).select("id", F.col("e.low").alias("lows"), F.col("e.high").alias("highs"))
    found = best_matches(anchors.join(demands, "id"), index, False, negatives)
    found = found.select("anchor_id", (F.col("demand") + 1).alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(best, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
