"""Whitening of vectors by their leading principal components.

Spark sums the vectors' covariance, one small matrix for each partition.  What is
left is as small as the vectors are long, and is solved by spectrum slicing: the
signs of the pivots in an LDLᵀ factorization of the covariance minus a shift count
the eigenvalues above the shift.  Halving an interval by that count isolates each
leading eigenvalue, Rayleigh quotient iteration then finds it with its vector, and
counts on both sides of it prove that it has the right number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = np.finfo(float).eps
PIVOT = (1 + 17**0.5) / 8  # bounds the growth of entries in the factorization


@dataclass
class Whitening:
    """A fitted whitening: what a vector is shifted by, and its components by falling eigenvalue."""

    n: int
    sums: list
    mean: np.ndarray
    components: np.ndarray  # one column each
    eigenvalues: np.ndarray
    trace: float


def is_usable(vector: str) -> Column:
    """Whether a vector is there, has entries, and all of them are finite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, bad), F.lit(False))


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of an LDLᵀ factorization."""
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        off = np.abs(a - np.diag(np.diag(a)))
        at, to = divmod(int(off.argmax()), len(a))
        i = int(np.abs(np.diag(a)).argmax())
        if abs(a[i, i]) >= PIVOT * off[at, to]:
            if a[i, i] == 0:  # nothing is left but zeros: eigenvalues equal to the shift
                return above
            above += bool(a[i, i] > 0)
            block, rest = [i], a[i, i].reshape(1, 1)
        else:  # a pivot of two rows has one eigenvalue on each side
            above += 1
            block, rest = [at, to], a[np.ix_([at, to], [at, to])]
        other = np.delete(np.arange(len(a)), block)
        side = a[np.ix_(other, block)]
        a = a[np.ix_(other, other)] - side @ np.linalg.solve(rest, side.T)
        a = (a + a.T) / 2
    return above


def _iterate(matrix: np.ndarray, low: float, high: float, known: np.ndarray, steps: int = 30) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the middle of an interval, orthogonal to the ``known`` vectors."""
    v = np.random.default_rng(known.shape[1]).standard_normal(len(matrix))
    scale, shift, error, best = np.abs(matrix).sum(1).max(), (low + high) / 2, np.inf, None
    for i in range(steps):
        v -= known @ (known.T @ v)
        v /= np.linalg.norm(v)
        value = float(v @ matrix @ v)
        now = np.linalg.norm(matrix @ v - value * v)
        if now < error:
            error, best = now, (value, v)
        elif error <= 100 * EPS * scale:
            break
        if i > 2 and low <= value <= high:  # the first steps keep the shift, to settle on the nearest eigenvalue
            shift = value
        try:
            v = np.linalg.solve(matrix - shift * np.eye(len(matrix)), v)
        except np.linalg.LinAlgError:  # the shift is the eigenvalue itself
            v = np.linalg.solve(matrix - (shift + 4 * EPS * scale) * np.eye(len(matrix)), v)
    return best


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest positive eigenvalues of a covariance, falling, and their unit vectors as columns.

    Eigenvalues that can't be told from 0 are left out.  Equal ones get
    orthogonal vectors.
    """
    scale = float(np.abs(matrix).sum(1).max(initial=0))  # no eigenvalue is larger
    tiny = 16 * len(matrix) * EPS * scale
    positive = count_above(matrix, tiny) if scale else 0
    values, vectors = [], np.zeros((len(matrix), 0))
    for number in range(1, min(k, positive) + 1):
        low, above_low, high, above_high = tiny, positive, scale + tiny, 0
        while True:
            alone, narrow = above_low - above_high == 1, high - low <= tiny
            if alone or narrow:
                value, vector = _iterate(matrix, low, high, vectors)
                if narrow or count_above(matrix, value - tiny) >= number > count_above(matrix, value + tiny):
                    break
            middle = (low + high) / 2
            above = count_above(matrix, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column(0)
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def covariance(df: DataFrame, vector: str, centre: np.ndarray) -> np.ndarray:
    """The covariance of vectors as long as ``centre``, with divisor n, centred before multiplying.

    ``centre`` is the mean as far as it's known; what it misses is corrected.
    """
    width = len(centre)

    def products(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in rows:
            if batch.num_rows:
                x = np.column_stack([_vectors(batch) - centre, np.ones(batch.num_rows)])
                total += x.T @ x
        at = np.triu_indices(width + 1)
        yield pa.record_batch([pa.array(at[0].astype(np.int32)), pa.array(at[1].astype(np.int32)), pa.array(total[at])], names=["i", "j", "total"])

    sums = np.zeros((width + 1, width + 1))
    parts = df.where(F.size(vector) == width).select(vector).mapInArrow(products, "i int, j int, total double")
    for i, j, total in parts.groupBy("i", "j").agg(F.sum("total")).collect():  # as many rows as the matrix has entries
        sums[i, j] = sums[j, i] = total
    n, missed = sums[-1, -1], sums[-1, :-1]
    return (sums[:-1, :-1] - np.outer(missed, missed) / n) / n if n else np.zeros((width, width))


def fit(df: DataFrame, vector: str, k: int = 8) -> Whitening:
    """A whitening by the ``k`` leading components of all usable vectors of ``df``.

    Repeated rows count as often as they occur.  Only vectors of the commonest
    length take part (of equally common ones, the greatest).  Without any, or if
    all are equal, there are no components.
    """
    rows = df.where(is_usable(vector)).select(vector)
    widths = rows.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).head(1)
    width, n = widths[0] if widths else (0, 0)
    entries = rows.where(F.size(vector) == width).select(F.posexplode(vector).alias("i", "x"))
    sums = [r.total for r in entries.groupBy("i").agg(F.sum("x").alias("total")).orderBy("i").collect()]
    mean = np.array([s / n for s in sums], float)
    matrix = covariance(rows, vector, mean)
    values, vectors = leading_eigenpairs(matrix, k)
    return Whitening(n, sums, mean, vectors, values, float(np.trace(matrix)))


def whiten(df: DataFrame, vector: str, model: Whitening, out: str = "whitened") -> DataFrame:
    """Adds ``out``: the vector's components, each with variance 1 over the fitted rows.

    Null for vectors that aren't usable or have another length than the fitted
    ones.  A column named ``out`` is replaced.
    """
    mean, projection = model.mean, model.components / np.sqrt(model.eigenvalues)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        x = vectors.flatten().to_numpy().reshape(len(vectors), len(mean))
        found = (x - mean) @ projection
        ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))

    fits = is_usable(vector) & (F.size(vector) == len(mean))
    filled = F.when(fits, F.col(vector).cast("array<double>")).otherwise(F.array_repeat(F.lit(0.0), len(mean)))
    return df.withColumn(out, F.when(fits, project(filled)))


def identity_error(df: DataFrame, vector: str, k: int) -> float:
    """The largest absolute entry of the covariance of whitened vectors minus the identity."""
    return float(np.abs(covariance(df, vector, np.zeros(k)) - np.eye(k)).max(initial=0))
