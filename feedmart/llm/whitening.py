"""Whitening of embeddings by a distributed QR factorisation.

The centred rows X are never gathered.  Spark adds up their Gram matrix, whose Cholesky factor
R makes the rows X R⁻¹ (a triangular solve per row) nearly orthonormal; two more passes over
the solved rows make them orthonormal to rounding.  A small shift on the first diagonal keeps
the factor defined where dimensions depend on each other.  The product of the three factors is
the R of X = QR, and its singular values and vectors are those of X, without ever squaring X's
condition number.  The driver holds a few matrices of dimensions by dimensions, whatever the
number of rows.

Defined results for odd input: vectors that are null or hold a null, a non-finite entry or one of
2³¹ or more are left out, and so are those whose length differs from most (of equally frequent lengths, the longest
counts).  Directions without variance are no components, so that a single distinct vector, or
an empty table, has none.  Repeated vectors count once in the fit and each get their result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import materialised

#: A direction whose spread is below this share of the widest one's has no variance.
FLAT = 1e-10


def _block(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def added_up(rows: DataFrame, column: str, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``measure`` (a matrix) over all blocks of rows of an array column.  Each task
    sends one matrix, cell by cell, and Spark adds them."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(_block(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (i, j, total)], ["i", "j", "v"])

    cells = (rows.select(column).mapInArrow(partial, f"i long, j long, v {kind}")
             .groupBy("i", "j").agg(F.sum(F.col("v").cast("decimal(38,0)" if kind == "long" else kind)).alias("v")).toPandas())
    out = np.zeros((cells["i"].max() + 1, cells["j"].max() + 1), object if kind == "long" else float)
    out[cells["i"], cells["j"]] = cells["v"].map(int) if kind == "long" else cells["v"]
    return out


def solve_right(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Q with Q ``upper`` = ``rows``, one column after another."""
    q = rows.T.copy()
    for j in range(len(upper)):
        q[j] = (q[j] - upper[:j, j] @ q[:j]) / upper[j, j]
    return q.T


def shifted_cholesky(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """Upper factor of ``gram``, with a shift on the diagonal if asked for or needed."""
    least = 11 * len(gram) * (len(gram) + 1) * np.finfo(float).eps / 2 * np.trace(gram)
    shift = least if shifted else 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(least, shift * 10)


@dataclass(frozen=True)
class Whitening:
    """``n`` fitted vectors with their exact ``sums`` by dimension, the ``components`` (rows, unit
    length) and their ``variances``, the largest first, and the ``total`` variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def mean(self) -> np.ndarray:
        return (self.sums / self.n).astype(float)

    def apply(self, rows: np.ndarray, most: int | None = None) -> np.ndarray:
        """Whitened rows, one column for each of the first ``most`` components."""
        return (rows - self.mean) @ (self.components[:most].T / np.sqrt(self.variances[:most]))

    def column(self, vector: Column, most: int | None = None) -> Column:
        """The whitened form of an array column, as an array."""
        @F.pandas_udf("array<double>")
        def whitened(batch: pd.Series) -> pd.Series:
            return pd.Series(list(self.apply(np.stack(batch.to_numpy()), most)) if len(batch) else [], dtype=object)
        return whitened(vector)


def fit(rows: DataFrame, column: str, passes: int = 3) -> Whitening | None:
    """Fit on every row of a stored table with an array column of whole numbers, all of one
    length.  None without variance."""
    n = rows.count()
    if n == 0:
        return None
    sums = added_up(rows, column, lambda x: x.sum(0, keepdims=True), "long")[0]
    mean, factors = (sums / n).astype(float), []
    for k in range(passes):
        def gram(x: np.ndarray) -> np.ndarray:
            q = x - mean
            for r in factors:
                q = solve_right(q, r)
            return q.T @ q
        g = added_up(rows, column, gram)
        if not np.trace(g) > 0:
            return None
        factors.append(shifted_cholesky(g, shifted=k == 0))
    whole = factors[0]
    for r in factors[1:]:
        whole = r @ whole
    _, spread, components = np.linalg.svd(whole)
    used = spread > FLAT * spread[0]
    return Whitening(n, sums, components[used], spread[used] ** 2 / n, float((spread ** 2).sum() / n))


def usable(vector: Column) -> Column:
    """Whether an array holds only finite numbers, below 2³¹ so that their sums stay exact."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0 ** 31)), F.lit(False))


def whole_steps(vector: Column, steps: int = 256) -> Column:
    """Each entry as a whole number of ``1 / steps``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long"))


def squared_deviation(vector: Column, fitted: Whitening) -> Column:
    """Sum over the dimensions of (n x - sum)², exact; null where it exceeds a long."""
    n = F.lit(fitted.n).cast("decimal(38,0)")
    sums = F.array(*[F.lit(int(s)).cast("decimal(38,0)") for s in fitted.sums])
    away = F.zip_with(vector, sums, lambda x, s: F.try_subtract(F.try_multiply(n, x.cast("decimal(38,0)")), s))
    total = F.aggregate(away, F.lit(0).cast("decimal(38,0)"),
                        lambda a, d: F.try_add(a, F.try_multiply(d, d)).cast("decimal(38,0)"))
    return total.try_cast("long")


def whitening_report(vectors: DataFrame, most: int = 4) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained and identity_error for each usable
    row of ``vectors`` (vec_id, embedding) and each of the first ``most`` components."""
    rows = vectors.filter(usable(F.col("embedding"))).select("vec_id", whole_steps(F.col("embedding")).alias("x"))
    distinct = materialised(rows.select("x").distinct())
    lengths = distinct.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    same = F.size("x") == (lengths.d if lengths else 0)
    fitted = fit(distinct.filter(same), "x") if lengths and lengths.d else None
    if fitted is None:
        return rows.limit(0).selectExpr("vec_id", "0 component", "0L n", "0L deviation", "0D whitened", "0D explained",
                                        "0D identity_error")

    def second_moment(x: np.ndarray) -> np.ndarray:
        w = fitted.apply(x, most)
        return w.T @ w
    error = np.abs(added_up(distinct.filter(same), "x", second_moment) / fitted.n - np.eye(len(fitted.variances[:most]))).max()
    shares = F.array(*[F.lit(float(v / fitted.total)) for v in fitted.variances[:most]])
    return (rows.filter(same)
            .select("vec_id", squared_deviation(F.col("x"), fitted).alias("deviation"), fitted.column(F.col("x"), most).alias("w"))
            .select("vec_id", "deviation", F.posexplode("w").alias("k", "whitened"))
            .select("vec_id", (F.col("k") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("k")).alias("explained"), F.lit(float(error)).alias("identity_error")))
