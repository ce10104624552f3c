"""Whitening of integer vectors by their principal components.

The scatter of the distinct vectors is summed exactly, around whole-number
means.  Its pivoted Cholesky factor is made orthogonal column by column with
one-sided Jacobi rotations: the norms of the rotated columns then give the
eigenvalues, and the columns themselves the components.  Small eigenvalues
keep their digits this way, which they lose where the covariance itself is
rotated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlens.llm.chunks import text_slices
from firmlens.llm.storage import staged

SLICE_ENTRIES = 1 << 20


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """Columns l with ``a = l @ l.T``, the largest remaining diagonal entry
    first; what is left within rounding of an entry's own size counts as zero."""
    rest = a.astype(np.longdouble)
    whole = np.diag(rest).copy()
    least = 8 * len(a) * np.finfo(np.longdouble).eps * whole
    columns = []
    while len(columns) < len(a):
        left = np.where(np.diag(rest) > least, np.diag(rest), 0)
        i = int(left.argmax())
        if not left[i]:
            break
        column = rest[:, i] / np.sqrt(rest[i, i])
        rest = rest - np.outer(column, column)
        rest[i], rest[:, i] = 0, 0
        columns.append(column)
    return np.array(columns).T.reshape(len(a), len(columns))


def orthogonal_columns(a: np.ndarray, sweeps: int = 40) -> np.ndarray:
    """Rotate pairs of columns until all are at right angles.  Each round
    turns disjoint pairs at once, and every pair meets once in a sweep."""
    a = np.array(a, np.float64)
    if a.shape[1] < 2:
        return a
    width = a.shape[1] + a.shape[1] % 2
    a = np.hstack([a, np.zeros((len(a), width - a.shape[1]))])
    seats = np.arange(width)
    for _ in range(sweeps):
        largest = 0.0
        for _ in range(width - 1):
            i, j = seats[: width // 2], seats[width // 2 :][::-1]
            x, y = a[:, i], a[:, j]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            off = np.abs(xy) > 1e-15 * np.sqrt(xx * yy)
            largest = max(largest, (np.abs(xy[off]) / np.sqrt(xx * yy)[off]).max(initial=0))
            half = np.divide(yy - xx, 2 * xy, out=np.zeros(len(xy)), where=off)
            tangent = np.where(off, np.where(half < 0, -1, 1) / (np.abs(half) + np.hypot(1, half)), 0)
            cosine = 1 / np.hypot(1, tangent)
            a[:, i], a[:, j] = cosine * (x - tangent * y), cosine * (y + tangent * x)
            seats[1:] = np.roll(seats[1:], 1)
        if largest < 1e-14:
            break
    return a


@dataclass
class Whitening:
    """Number and per-dimension sums of the distinct vectors, the components
    (unit rows, largest eigenvalue first), their standard deviations and
    shares of the whole variance, and how far the whitened vectors'
    covariance is from the identity, as measured."""

    n: int
    sums: list[int]
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors less the mean; whole numbers are taken off first, exactly."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        return (x - whole) - np.array([s % self.n for s in self.sums], np.float64) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components.T / self.deviations

    def distances(self, x: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (n * x - sum)**2, exactly; None beyond 64 bits."""
        near = (self.centred(x) ** 2).sum(1) * float(self.n) ** 2
        kind = np.int64 if near.max(initial=0) < 2.0**62 else object
        off = x.astype(kind) * self.n - np.array(self.sums, kind)
        return [int(v) if v < 2**63 else None for v in (off**2).sum(1)]


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _totals(vectors: DataFrame, kind: str, figures: Callable[[np.ndarray], np.ndarray]) -> list:
    """Sum of ``figures(vectors)``, a flat array, over all vectors.  Tasks add
    up their own, Spark the rest; only the totals come to the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for part in text_slices(batch, 0, SLICE_ENTRIES):
                found = figures(_matrix(part.column(0)))
                total = found if total is None else total + found
        if total is not None:
            values = pa.array(list(total), pa.float64()) if kind == "double" else pa.array([int(v) for v in total], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), values], names=["i", "v"])

    summed = vectors.mapInArrow(run, f"i bigint, v {kind}").groupBy("i").agg(F.sum("v").cast(kind).alias("v"))
    return [r["v"] for r in sorted(summed.collect())]


def _exact(x: np.ndarray) -> np.ndarray:
    """The same whole numbers as doubles where sums of products stay exact in
    them, which is far faster, or as Python integers."""
    most = float(np.abs(x).max(initial=0))
    return x.astype(np.float64 if most * most * len(x) < 2**53 else object)


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = 16) -> Whitening:
    """Learn from the distinct ones of ``vectors``, arrays of as many integers
    each; null arrays take no part.

    There are fewer components where the vectors vary in fewer directions,
    and none for a single vector.
    """
    x = F.col(f"`{vector}`").cast("array<bigint>")
    distinct = staged(vectors.select(x.alias("x")).where("x IS NOT NULL").distinct(), "distinct-vectors")
    n = distinct.count()
    sums = [int(v) for v in _totals(distinct, "decimal(38,0)", lambda x: _exact(x).sum(0).astype(object))]
    d = len(sums)
    if not d:
        return Whitening(n, sums, np.zeros((0, d)), np.zeros(0), np.zeros(0))
    middle = np.array([round(s / n) for s in sums], np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        off = _exact(x - middle)
        return (off.T @ off).astype(object).ravel()

    off = [s - n * int(m) for s, m in zip(sums, middle)]
    scatter = [n * int(v) - off[i // d] * off[i % d] for i, v in enumerate(_totals(distinct, "decimal(38,0)", products))]  # n**2 times the covariance
    a = np.array([np.longdouble(str(v)) for v in scatter]).reshape(d, d)
    columns = orthogonal_columns(pivoted_cholesky(a))
    norms = np.sqrt((columns**2).sum(0))
    order = np.argsort(-norms, kind="stable")[: min(components, int((norms > 0).sum()))]
    found = (columns[:, order] / norms[order]).T
    found *= np.sign(found[np.arange(len(found)), np.abs(found).argmax(1)])[:, None]
    model = Whitening(n, sums, found, norms[order] / n, (norms[order] ** 2 / float(np.trace(a))) if len(order) else np.zeros(0))

    def moments(x: np.ndarray) -> np.ndarray:
        z = model.whitened(x)
        return np.concatenate([z.sum(0), (z.T @ z).ravel()])

    if len(order):
        figures = np.array(_totals(distinct, "double", moments)) / n
        mean, squares = figures[: len(order)], figures[len(order) :].reshape(len(order), -1)
        model.identity_error = float(np.abs(squares - np.outer(mean, mean) - np.eye(len(order))).max())
    return model


def with_whitened(df: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Replace ``vector`` by ``whitened``, one value for each component, and
    ``deviation``, n squared times the squared distance from the mean (null
    beyond 64 bits).  Rows whose vector is null go."""
    others = [c for c in df.columns if c not in (vector, "whitened", "deviation")]
    x = F.col(f"`{vector}`").cast("array<bigint>")
    rows = df.select(*[F.col(f"`{c}`") for c in others], x.alias("deviation")).where(F.col("deviation").isNotNull())
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, len(others), SLICE_ENTRIES):
                x = _matrix(part.column(len(others)))
                made = [pa.array(list(model.whitened(x)), pa.list_(pa.float64())), pa.array(model.distances(x), pa.int64())]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names=names)

    return rows.mapInArrow(run, schema)
