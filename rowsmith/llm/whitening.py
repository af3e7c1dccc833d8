"""Whitening of embeddings by shifted CholeskyQR.

The distinct vectors, centred, form a tall matrix A. Each pass sums the small Gram
matrix of its rows across all tasks, takes its Cholesky factor R and goes on with
A R^-1, whose columns are closer to orthogonal; rows are solved against R where they
lie, so no row moves. A shift keeps the factor defined when directions have little or
no spread. The product of the factors has the singular values and right vectors of A,
to double precision, which a covariance matrix alone could not give.

Vectors are compared and averaged on a grid: each entry c becomes floor(scale * c).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.session import read_table, stored

SCALE = 256
N_COMPONENTS = 4
#: Components whose spread is below this part of the largest one count as none.
NO_SPREAD = 1e-20

_MAX_PASSES = 12
_ROUNDING = np.finfo("f8").eps


@dataclass
class Whitening:
    """What whitening needs to know of the distinct vectors."""

    n: int
    sums: list[int]
    components: np.ndarray  # one unit vector per column
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) @ self.components / np.sqrt(self.variances)


def on_grid(vectors: DataFrame, vector_col: str, scale: int = SCALE, out: str = "_x") -> DataFrame:
    """``vectors`` with ``floor(scale * entry)`` of each entry in ``out``, without the rows whose
    vector is null or holds a null or non-finite entry."""
    finite = F.forall(vector_col, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(F.col(vector_col).isNotNull() & finite).withColumn(
        out, F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale).cast("long"))
    )


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _gram(points: DataFrame, width: int, transform: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the outer products of all transformed rows: one matrix per task, added up entry by entry."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            rows = transform(_matrix(batch.column(0), width))
            total = total + rows.T @ rows
        if np.ndim(total):
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "value"])

    entries = points.mapInArrow(partial, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value")).collect()
    size = max(i for i, _, _ in entries) + 1
    gram = np.zeros((size, size))
    for i, j, value in entries:
        gram[i, j] = value
    return (gram + gram.T) / 2


def _triangular_factor(points: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """A matrix R with RᵀR = AᵀA for the centred rows A, as the product of each pass's factor."""
    width = len(mean)
    factors: list[np.ndarray] = []

    def solved(rows: np.ndarray) -> np.ndarray:
        rows = rows - mean
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows.T).T
        return rows

    whole = np.eye(width)
    for _ in range(_MAX_PASSES):
        gram = _gram(points, width, solved)
        values, vectors = np.linalg.eigh(gram)
        # directions without spread stay at 0, all others come to 1
        if np.minimum(np.abs(values), np.abs(values - 1)).max() < 1e-10:
            break
        shift = 11 * (n * width + width * (width + 1)) * _ROUNDING * values[-1]
        factors.append(np.linalg.cholesky(gram + min(shift, 1e-3 * values[-1]) * np.eye(width)).T)
        whole = factors[-1] @ whole
    return np.sqrt(np.maximum(values, 0))[:, None] * vectors.T @ whole


def fit_whitening(points: DataFrame, n_components: int = N_COMPONENTS) -> Whitening | None:
    """Fit on a table of one column of integer vectors, all of the same length, each counted once.
    None for an empty table or vectors without entries."""
    points = stored(points.distinct(), "distinct-vectors")
    column = points.columns[0]
    n, width = points.agg(F.count(F.lit(1)), F.max(F.size(column))).first()
    if not n or not width:
        return None
    entries = points.select(F.posexplode(column).alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s"))
    sums = [row.s for row in entries.orderBy("i").collect()]
    mean = np.array([s / n for s in sums])
    _, spreads, directions = np.linalg.svd(_triangular_factor(points, mean, n))
    variances = spreads**2 / n
    found = min(n_components, int((variances > NO_SPREAD * variances[0]).sum()))
    fitted = Whitening(n, sums, directions[:found].T, variances[:found], float(variances.sum()))
    if found:
        with_ones = lambda rows: np.hstack([fitted.apply(rows), np.ones((len(rows), 1))])
        moments = _gram(points, width, with_ones) / n
        covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
        fitted.identity_error = float(np.abs(covariance - np.eye(found)).max())
    return fitted


_RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
    n_components: int = N_COMPONENTS, scale: int = SCALE,
) -> DataFrame:
    """``(<id_col>, component, n, deviation, whitened, explained, identity_error)``: one row for each row
    of ``vectors`` and each of the first components, numbered from 1 by falling variance.

    ``deviation`` is the exact sum of ``(n * x - S)^2`` over the entries x of a vector, S being the sums of
    the ``n`` distinct vectors, null above the largest long; ``whitened`` is the vector's place on the component, in standard deviations;
    ``explained`` the component's share of all variance; ``identity_error`` how far the covariance of the
    whitened distinct vectors is from the identity. Rows whose vector is null or holds null, infinite
    or NaN entries are left out, and so are vectors of another length than most distinct ones (of two
    lengths equally common, the longer). Repeated rows are returned each but fitted once. Components
    without variance are left out: equal vectors give no rows."""
    rows = on_grid(vectors.select(F.col(id_col).alias("_id"), F.col(vector_col).alias("_v")), "_v").select("_id", "_x")
    lengths = rows.select("_x").distinct().groupBy(F.size("_x").alias("width")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    width = usual.width if usual else 0
    rows = rows.where(F.size("_x") == width)
    fitted = fit_whitening(rows.select("_x"), n_components)
    id_type = dict(vectors.dtypes)[id_col]
    if fitted is None or not len(fitted.variances):
        return vectors.sparkSession.createDataFrame([], f"`{id_col}` {id_type}, {_RESULT}")
    shares = (fitted.variances / fitted.total_variance).tolist()

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width)
            whitened = fitted.apply(x)
            k = whitened.shape[1]
            wide = x.astype(object) * fitted.n - np.array(fitted.sums, dtype=object)  # exact at any size
            deviation = [d if d < 1 << 63 else None for d in (wide * wide).sum(axis=1)]
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype="i4"), len(x))),
                    pa.array(np.full(len(each), fitted.n)), pa.array([d for d in deviation for _ in range(k)], pa.int64()),
                    pa.array(whitened.ravel()), pa.array(shares * len(x), pa.float64()),
                    pa.array(np.full(len(each), fitted.identity_error)),
                ],
                ["_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(placed, f"_id {id_type}, {_RESULT}").withColumnRenamed("_id", id_col)


def embedding_whitening(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their four strongest components."""
    return whiten(read_table(spark, root, "embeddings"))
