"""Whitens embeddings: projects them on their leading principal components, scaled to variance one.

The covariance is summed over all vectors, centred first, in whole numbers.  It
has one row per dimension, so its eigenvalues are found where the job starts, by
slicing the spectrum: for any number s, the signs of D in the factorisation
``L D L^T`` of the covariance minus s tell how many eigenvalues lie above s
(Sylvester's law of inertia).  Halving intervals by these counts isolates every
leading eigenvalue; Rayleigh quotient iteration then converges to its
eigenvector, cubically, and a last pair of counts certifies its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.session import prepare, table

#: Entries become whole numbers of 1/64, moved by a million.
STEPS, SHIFT = 64, 1_000_000
EPS = np.finfo(float).eps
EXACT = float(1 << 53)


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of the symmetric ``a`` (Householder)."""
    a = a.copy()
    for k in range(len(a) - 2):
        x = a[k + 1:, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(x)
        if size == 0:
            continue
        u = x / size
        rest = a[k + 1:, k + 1:]
        p = rest @ u
        q = p - (u @ p) * u
        rest -= 2 * (np.outer(u, q) + np.outer(q, u))
        a[k + 1:, k] -= 2 * (u @ a[k + 1:, k]) * u
    return np.diagonal(a).copy(), np.diagonal(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift: the positive pivots of the L D L^T of the shifted matrix."""
    tiny = np.finfo(float).tiny / EPS
    least = max(tiny, EPS * EPS * float(np.abs(beside).max(initial=0)))
    pivot = diagonal[0] - shifts
    above = (pivot > 0).astype(np.int64)
    for d, b in zip(diagonal[1:], beside):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = d - shifts - b * b / pivot
        above += pivot > 0
    return above


def leading_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The up to ``most`` greatest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that rounding can't tell from zero are left out.  Equal ones share
    a space, of which any orthonormal basis will do.
    """
    size = len(covariance)
    scale = float(np.abs(covariance).sum(axis=1).max(initial=0))
    if scale == 0:
        return np.zeros(0), np.zeros((size, 0))
    diagonal, beside = tridiagonal(covariance / scale)
    number = np.arange(1, min(most, size) + 1)
    slack = 4 * size * EPS
    low, high = np.full(len(number), -1.0 - slack), np.full(len(number), 1.0 + slack)

    def halve(rounds: int) -> None:
        """Keep ``number`` or more eigenvalues above each ``low``, and fewer above each ``high``."""
        for _ in range(rounds):
            middle = (low + high) / 2
            below = count_above(diagonal, beside, middle) >= number
            low[below], high[~below] = middle[below], middle[~below]

    halve(20)
    a, eye = covariance / scale, np.eye(size)
    values, vectors = [], np.zeros((size, 0))
    rng = np.random.default_rng(3)
    for i in range(len(number)):
        while True:
            mu = (low[i] + high[i]) / 2
            v = rng.standard_normal(size)
            for step in range(12):
                # What earlier eigenvectors span is left out, so that close eigenvalues get vectors of their own.
                v -= vectors @ (vectors.T @ v)
                v /= np.linalg.norm(v)
                if step > 2:
                    mu = v @ a @ v
                    if np.linalg.norm(a @ v - mu * v) <= slack / 4:
                        break
                try:
                    v = np.linalg.solve(a - mu * eye, v)
                except np.linalg.LinAlgError:
                    v = np.linalg.solve(a - (mu + slack) * eye, v)
            above, from_ = count_above(diagonal, beside, np.array([mu + slack, mu - slack]))
            if above < number[i] <= from_ or high[i] - low[i] <= slack:
                break
            halve(8)
        v -= vectors @ (vectors.T @ v)
        v /= np.linalg.norm(v)
        value = v @ a @ v
        if value <= slack:
            break
        values.append(value)
        vectors = np.column_stack([vectors, v])
    return np.array(values) * scale, vectors


@dataclass
class Whitening:
    """What the fit list tells: its size and sums, and the components with their variances."""

    n: int
    sums: np.ndarray  # per dimension, of the whole numbers
    total: float  # variance over all dimensions
    values: np.ndarray
    vectors: np.ndarray
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of rows of whole numbers."""
        base, part = np.divmod(self.sums, self.n)
        return ((x - base) - part / self.n) @ (self.vectors / np.sqrt(self.values))

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Exact sums of squares of ``n * x - sums``; NULL where a long can't hold them."""
        base, part = np.divmod(self.sums, self.n)
        far = ((self.n * (x - base).astype(float) - part) ** 2).sum(axis=1)
        with np.errstate(over="ignore"):
            exact = ((self.n * (x - base) - part) ** 2).sum(axis=1)
        return pa.array(exact, mask=far > 2.0**63 * (1 - 1e-9))


def whole_numbers(column: pa.Array, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows that can be used, and their entries as whole numbers.

    Rows are left out if they are NULL, hold NULL, NaN or an infinity, or don't
    have ``size`` entries.
    """
    lengths = np.asarray(pc.fill_null(pc.list_value_length(column), -1))
    rows = np.flatnonzero(lengths == size)
    flat = column.take(pa.array(rows)).flatten()
    entries = np.asarray(flat.cast(pa.float64()).fill_null(np.nan)).reshape(len(rows), size)
    fine = np.isfinite(entries).all(axis=1)
    return rows[fine], np.floor(STEPS * entries[fine]).astype(np.int64) + SHIFT


def _sums(vectors: DataFrame, totals: Callable[[pa.Array], tuple[int, np.ndarray]], width: int,
          kind: str = "long") -> tuple[int, np.ndarray]:
    """The number of rows and the ``width`` sums that ``totals`` makes of each batch, over all batches.

    Each task adds up its batches and returns one row per sum.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        for batch in batches:
            rows, found = totals(batch.column("embedding"))
            n, sums = n + rows, sums + found
        if n:
            values = np.concatenate([[n], np.ravel(sums)])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

    summed = vectors.select("embedding").mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(
        F.sum("value").alias("value")).toPandas()
    out = np.zeros(width + 1, np.int64 if kind == "long" else float)
    out[summed["place"].to_numpy(np.int64)] = summed["value"]
    return int(out[0]), out[1:]


def fit(vectors: DataFrame, most: int = 32) -> Whitening | None:
    """Learn the whitening from all rows of ``vectors`` (column ``embedding``); None if no row can be used.

    If lengths differ, the most frequent one counts, and of equally frequent ones
    the greatest; vectors of other lengths are left out.
    """
    prepare(vectors.sparkSession)
    length = F.size("embedding").alias("size")
    sizes = vectors.where(F.size("embedding") > 0).groupBy(length).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return None
    size = sizes["size"]

    def first_moments(column: pa.Array) -> tuple[int, np.ndarray]:
        _, x = whole_numbers(column, size)
        return len(x), x.sum(axis=0)

    n, sums = _sums(vectors, first_moments, size)
    if not n:
        return None
    centre = sums // n

    def second_moments(column: pa.Array) -> tuple[int, np.ndarray]:
        _, x = whole_numbers(column, size)
        x = x - centre
        if len(x) * float(np.abs(x).max(initial=0)) ** 2 < EXACT:
            return len(x), (x.T.astype(float) @ x.astype(float)).astype(np.int64)  # exact, and faster
        return len(x), x.T @ x

    _, squares = _sums(vectors, second_moments, size * size)
    rest = (sums - n * centre) / n  # what the whole-numbered centre is off
    covariance = squares.reshape(size, size) / n - np.outer(rest, rest)
    values, components = leading_components((covariance + covariance.T) / 2, most)
    model = Whitening(n, sums, float(np.trace(covariance)), values, components)
    k = len(values)
    if k:
        def whitened_moments(column: pa.Array) -> tuple[int, np.ndarray]:
            z = model.project(whole_numbers(column, size)[1])
            return len(z), np.concatenate([z.sum(axis=0), (z.T @ z).ravel()])

        _, moments = _sums(vectors, whitened_moments, k + k * k, "double")
        mean = moments[:k] / n
        error = moments[k:].reshape(k, k) / n - np.outer(mean, mean) - np.eye(k)
        model.identity_error = float(np.abs(error).max())
    return model


def whiten(vectors: DataFrame, most: int = 32) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained and identity_error: a row for each vector and component.

    Components are numbered from 1 by falling variance; ``explained`` is their
    share of it.  ``deviation`` is how far a vector is from the mean, as an exact
    number (NULL if a long can't hold it), and ``identity_error`` the greatest
    difference between the covariance of all whitened vectors and the identity.
    Vectors that are NULL or hold NULL or non-finite entries are left out.
    Repeated rows give repeated rows, and equal vectors get equal values.  There
    are no more components than dimensions in which the vectors differ, so a table
    of equal vectors, like an empty one, gives no rows.  Other columns are ignored.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, deviation long, whitened double, explained double"
    model = fit(vectors, most)
    spark = vectors.sparkSession

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, share = len(model.values), model.values / model.total
        for batch in batches:
            rows, x = whole_numbers(batch.column("embedding"), len(model.sums))
            each = pa.array(np.repeat(np.arange(len(rows)), k))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(rows)).take(each),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                model.deviations(x).take(each), pa.array(model.project(x).ravel()), pa.array(np.tile(share, len(rows))),
            ], ["vec_id", "component", "deviation", "whitened", "explained"])

    if model is None or not len(model.values):
        rows, n, error = spark.createDataFrame([], schema), 0, 0.0
    else:
        rows, n, error = vectors.select("vec_id", "embedding").mapInArrow(apply, schema), model.n, model.identity_error
    return rows.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
                       F.lit(error).alias("identity_error"))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 leading whitened components of every embedding."""
    return whiten(table(spark, tables_dir, "embeddings"))
