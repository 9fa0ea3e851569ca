"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

With the centred vectors as the rows of X, the method builds orthonormal directions v and
row weights u with X V = U B for a small bidiagonal matrix B, from products Xv and Xᵀu
alone. The singular values and vectors of B give the components and their deviations.

Every u is X times a vector of the space of embeddings, so Spark keeps only such vectors
and computes a row's weights from the row. One pass over the rows gives Xv, its products with all
earlier u, and Xᵀ(Xv); what the reorthogonalisation takes off follows from earlier passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from thermoflow.session import read_table

from .common import stored

# A direction shorter than this share of the largest one is rounding error.
_NOTHING = 1e-12
_SEED = 7


@dataclass(frozen=True)
class Whitening:
    """Components of a set of whole-number vectors: unit `directions` (rows), by falling `variances`.

    `n` vectors with per-dimension `sums`; `explained` is each variance's share of the total,
    `identity_error` the largest difference between the whitened vectors' covariance and the identity.
    """

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """`vector` times `scale`, each entry rounded down; null if it is null, empty or has null or non-finite entries."""
    entries = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(entries, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0), F.transform(entries, lambda x: F.floor(x * scale).cast("long")))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow list column of equally long lists as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _summed(rows: DataFrame, part) -> np.ndarray:
    """The sum of `part(matrix)`, an array of fixed length, over all blocks of `rows(x)`; each task sends one row."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if len(batch):
                total = total + part(_matrix(batch.column(0)))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "value"])

    found = rows.mapInArrow(sums, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    return found.sort_values("at")["value"].to_numpy()


def whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """The main `components` of `vectors(x)`, a table of distinct arrays of longs, all of one length.

    Each covariance has divisor n. There are fewer components if the vectors vary in fewer
    directions; None without any vector. The table is read once per dimension, so that equal
    variances are all found.
    """
    facts = (vectors.select(F.posexplode("x").alias("at", "value")).groupBy("at")
                    .agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("sum"), F.count("*").alias("n")).orderBy("at").collect())
    if not facts:
        return None
    n, sums = facts[0].n, [int(r["sum"]) for r in facts]
    mean, size = np.array([s / n for s in sums]), len(sums)
    trace = float(_summed(vectors, lambda m: np.array([np.square(m - mean).sum()]))[0])

    random = np.random.default_rng(_SEED)
    v, weights, images = np.zeros((0, size)), np.zeros((0, size)), np.zeros((0, size))   # v, and u = X weights, images = Xᵀu
    bidiagonal = np.zeros((size, size))
    new, link = _direction(random.standard_normal(size), v), 0.0
    for k in range(size):
        v = np.vstack([v, new])
        # Xv less what the last link explains is X times this vector.
        rest = new - (link * weights[-1] if k else 0)

        def products(m: np.ndarray, rest=rest, weights=weights) -> np.ndarray:
            m = m - mean
            p = m @ rest
            with_u = np.zeros(size)
            with_u[:len(weights)] = (p @ m) @ weights.T
            return np.concatenate([[p @ p], with_u, p @ m])

        found = _summed(vectors, products)
        square, with_u, image = found[0], found[1:1 + k], found[1 + size:]
        rest, image = rest - with_u @ weights, image - with_u @ images
        length = np.sqrt(max(square - with_u @ with_u, 0.0))
        if length <= _NOTHING * np.sqrt(trace):
            length, rest, image = 0.0, np.zeros(size), np.zeros(size)
        else:
            rest, image = rest / length, image / length
        weights, images = np.vstack([weights, rest]), np.vstack([images, image])
        bidiagonal[k, k] = length
        if k + 1 < size:
            new = image - length * v[-1]
            link = float(np.linalg.norm(new - v.T @ (v @ new)))
            if link <= _NOTHING * np.sqrt(trace):
                link, new = 0.0, random.standard_normal(size)
            new = _direction(new, v)
            bidiagonal[k, k + 1] = link
    _, deviations, right = np.linalg.svd(bidiagonal)
    kept = int((deviations[:components] > 1e-7 * np.sqrt(trace)).sum()) if trace else 0
    directions, variances = right[:kept] @ v, np.square(deviations[:kept]) / n
    error = 0.0
    if kept:
        scaled = directions.T / np.sqrt(variances)
        covariance = _summed(vectors, lambda m: (lambda w: (w.T @ w).ravel())((m - mean) @ scaled)).reshape(kept, kept) / n
        error = float(np.abs(covariance - np.eye(kept)).max())
    return Whitening(n, sums, directions, variances, variances * n / trace if trace else variances, error)


def _direction(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    """`vector` without its parts along the orthonormal `others`, at length 1."""
    for _ in range(2):
        vector = vector - others.T @ (others @ vector)
    return vector / np.linalg.norm(vector)


def whitened(x: Column, model: Whitening) -> Column:
    """The whitened vector of each `x`: one double per component."""
    mean = np.array([s / model.n for s in model.sums])
    scaled = model.directions.T / np.sqrt(model.variances)

    @F.pandas_udf("array<double>")
    def of(rows: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(rows.to_numpy()).astype(float) - mean) @ scaled) if len(rows) else [])
    return of(x)


def deviation(x: Column, model: Whitening) -> Column:
    """n² times the squared distance of each `x` from the mean: a whole number, exact."""
    sums = F.array(*[F.lit(s).cast("decimal(19,0)") for s in model.sums])
    off = F.zip_with(x, sums, lambda a, s: (a * F.lit(model.n).cast("decimal(18,0)") - s).cast("decimal(19,0)"))
    return F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's first four whitened coordinates, one row per component."""
    return whitened_components(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")


def whitened_components(df: DataFrame, id_col: str, vector_col: str, components: int = 4) -> DataFrame:
    """Whiten a column of vectors: one row per row of `df` with a usable vector, and component.

    The components are those of the distinct vectors, so copies have no weight. Rows whose
    vector is null, empty or has null or non-finite entries are left out; repeated rows stay repeated;
    other columns are not read. Vectors have one length. Without any variation the result is empty.
    """
    rows = df.select(F.col(id_col), whole_numbers(F.col(vector_col)).alias("x")).where("x is not null")
    model = whitening(stored(rows.select("x").distinct(), "fit-vectors"), components)
    shares = [] if model is None else [float(e) for e in model.explained]
    if not shares:
        return df.sparkSession.createDataFrame([], df.select(id_col).schema.add("component", "integer").add("n", "long")
                                               .add("deviation", "long").add("whitened", "double").add("explained", "double").add("identity_error", "double"))
    return (rows.select(id_col, deviation(F.col("x"), model).cast("long").alias("deviation"), whitened(F.col("x"), model).alias("w"))
                .select(id_col, "deviation", F.posexplode("w").alias("at", "whitened"))
                .select(id_col, (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                        F.element_at(F.array(*map(F.lit, shares)), F.col("at") + 1).alias("explained"),
                        F.lit(model.identity_error).alias("identity_error")))
