"""Whitening of embeddings: uncorrelated components of equal variance.

Entries are first put on an integer grid, so that equal vectors are equal to the
last bit and sums over the corpus are exact. The covariance is taken over the
distinct vectors: their mean is broadcast, each task sums the products of its
centred rows, and the tasks' sums are added up. The matrix, as wide as a vector
is long, is then small enough for one machine: Householder reflections make it
tridiagonal, counting sign changes (Sturm) brackets the leading eigenvalues,
which bisection narrows down, and inverse iteration finds their vectors, kept
orthogonal within clusters of close eigenvalues. The components are broadcast
and every row is projected on them.

Rows whose vector is null, or holds a null or non-finite entry, are left out, as
are vectors of another length than most. Rows that repeat are projected each but
fitted once. Entries beyond 2**53 on the grid count as that. Directions without
variance give no component, so one distinct vector, or an empty table, gives an
empty result. A deviation beyond 64 bits is null. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.shared import read_table, written

COMPONENTS = 16
STEPS_PER_UNIT = 64
OFFSET = 1_000_000
LARGEST = 1 << 53
NO_VARIANCE = 1e-12  # of the trace

RESULT_SCHEMA = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def on_grid(rows: DataFrame) -> DataFrame:
    """(vec_id, x) of the rows with a usable vector; x holds longs."""
    entries = F.col("embedding").cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    limit = F.lit(float(LARGEST))

    def step(c):
        return F.floor(F.greatest(-limit, F.least(limit, c * STEPS_PER_UNIT))) + OFFSET

    return rows.where(F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(entries, step).alias("x")
    )


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


def _summed_products(vectors: DataFrame, project: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """The sum over ``vectors`` of y yT, where y is the centred vector times ``project``."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((project.shape[1],) * 2)
        for rows in batches:
            if len(rows):
                y = (_matrix(rows["x"]) - mean) @ project
                total += y.T @ y
        yield pd.DataFrame({"i": range(len(total)), "products": list(total)})

    parts = vectors.select("x").mapInPandas(run, "i int, products array<double>")
    sums = parts.select("i", F.posexplode("products").alias("j", "p")).groupBy("i", "j").agg(F.sum("p").alias("p")).toPandas()
    out = np.zeros((project.shape[1],) * 2)
    out[sums["i"], sums["j"]] = sums["p"]
    return out


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the Householder vectors that make a symmetric matrix tridiagonal."""
    a, mirrors = matrix.astype(float).copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        mirrors.append(v)
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
        a[k, k + 1 :] = a[k + 1 :, k]
    return a.diagonal().copy(), a.diagonal(1).copy(), mirrors


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, by bisection on Sturm counts."""
    squares = np.concatenate([[0.0], beside**2])
    reach = np.abs(np.concatenate([[0.0], beside])) + np.abs(np.concatenate([beside, [0.0]]))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    tiny = np.finfo(float).eps * max(abs(low[0]), abs(high[0]), np.finfo(float).tiny)
    rank = np.arange(1, count + 1)  # the k-th largest has k eigenvalues at or above it
    while True:
        middle = (low + high) / 2
        if not ((low < middle) & (middle < high) & (high - low > tiny)).any():
            return middle
        below, q = np.zeros(count, dtype=int), np.ones(count)
        for d, s in zip(diagonal, squares):
            q = d - middle - s / q
            q = np.where(np.abs(q) < tiny * 1e-3, -tiny * 1e-3, q)
            below += q < 0
        above = len(diagonal) - below >= rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchanges; zero pivots become ``tiny``."""
    n = len(diagonal)
    rows = [(diagonal[0], beside[0] if n > 1 else 0.0, 0.0, right[0])]
    for k in range(1, n):
        a, b, c, r = rows[-1]
        below = (beside[k - 1], diagonal[k], beside[k] if k < n - 1 else 0.0, right[k])
        if abs(below[0]) > abs(a):
            rows[-1], below = below, (a, b, c, r)
            a, b, c, r = rows[-1]
        factor = below[0] / (a or tiny)
        rows.append((below[1] - factor * b, below[2] - factor * c, 0.0, below[3] - factor * r))
    out = np.zeros(n + 2)
    for k in range(n - 1, -1, -1):
        a, b, c, r = rows[k]
        out[k] = (r - b * out[k + 1] - c * out[k + 2]) / (a if abs(a) > tiny else tiny)
    return out[:n]


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    diagonal, beside, mirrors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, count)
    size = max(np.abs(diagonal).max(), np.abs(beside).max(initial=0.0))
    tiny, start = np.finfo(float).eps * size, np.random.default_rng(1)
    vectors = np.zeros((len(diagonal), count))
    cluster = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * size:
            cluster = k
        close = vectors[:, cluster:k]
        v = start.standard_normal(len(diagonal))
        for _ in range(5):
            v = _solve(diagonal - (value - tiny * (k - cluster)), beside, v / np.linalg.norm(v), tiny)
            for _ in range(2):
                v -= close @ (close.T @ v)
        vectors[:, k] = v / np.linalg.norm(v)
    for k in range(len(mirrors) - 1, -1, -1):
        part = vectors[k + 1 :]
        part -= 2 * np.outer(mirrors[k], mirrors[k] @ part)
    return values, vectors


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum over the dimensions of (n*x - S)**2, exact."""
    if float(n) * np.abs(x - sums / n).max() * np.sqrt(x.shape[1]) < 2**31 and n * float(np.abs(x).max()) < 2**62:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = (sum((n * int(e) - int(s)) ** 2 for e, s in zip(row, sums)) for row in x)
    return [d if d < 1 << 63 else None for d in exact]


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable row of ``rows`` (vec_id, embedding) and component."""
    spark = rows.sparkSession
    nothing = spark.createDataFrame([], RESULT_SCHEMA)
    usable = on_grid(rows)
    width = usable.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if width is None or not width["width"]:
        return nothing
    usable = usable.where(F.size("x") == width["width"])
    fitted = written(usable.select("x").distinct(), "distinct_vectors")
    totals = fitted.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(
        F.sum(F.col("x").cast("decimal(38,0)")).alias("s"), F.count(F.lit(1)).alias("n")
    )
    totals = sorted(totals.collect())  # one row per dimension
    n, sums = totals[0]["n"], np.array([int(t["s"]) for t in totals], dtype=object)
    if max(abs(s) for s in sums) < 1 << 62:
        sums = sums.astype(np.int64)
    mean = (sums / n).astype(float)

    covariance = _summed_products(fitted, np.eye(len(mean)), mean) / n
    trace = covariance.trace()
    if not trace:
        return nothing
    values, vectors = leading_eigenvectors(covariance, min(components, len(mean)))
    values = values[values > NO_VARIANCE * trace]
    project = vectors[:, : len(values)] / np.sqrt(values)
    error = float(np.abs(_summed_products(fitted, project, mean) / n - np.eye(len(values))).max())
    explained, numbers = values / trace, np.arange(1, len(values) + 1, dtype=np.int32)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            if not len(part):
                continue
            x = _matrix(part["x"])
            each = len(numbers)
            yield pd.DataFrame({
                "vec_id": part["vec_id"].astype("Int64").repeat(each).reset_index(drop=True),
                "component": np.tile(numbers, len(x)),
                "n": n,
                "deviation": pd.Series(_deviations(x, n, sums), dtype="Int64").repeat(each).reset_index(drop=True),
                "whitened": ((x - mean) @ project).ravel(),
                "explained": np.tile(explained, len(x)),
                "identity_error": error,
            })

    return usable.mapInPandas(run, RESULT_SCHEMA)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the 16 leading components of the corpus."""
    return whiten(read_table(spark, root, "embeddings"))
