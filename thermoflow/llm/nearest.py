"""Nearest neighbours through randomly rotated one-bit codes with error bounds."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from thermoflow.session import read_table

from .common import stored

#: Rows of one group: candidates and queries that meet in one task.
CANDIDATES, QUERIES = 16_384, 4_096
#: Codes have at least so many bits; shorter vectors are padded with zeros before the rotation.
MIN_BITS = 512
_QUERIES_AT_ONCE = 64
_CODE = "id long, content long, dim int, bits binary, length double, fit double"


@lru_cache(maxsize=8)
def rotation(dim: int, seed: int = 1) -> np.ndarray:
    """The first `dim` rows of a random orthogonal matrix as wide as a code, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(max(dim, MIN_BITS),) * 2))
    return (q * np.sign(np.diag(r)))[:dim]


def encode(vectors: np.ndarray, center: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of `vectors`: packed signs of the rotated direction from `center`, its length, and how well the signs fit it."""
    away = vectors - center
    length = np.linalg.norm(away, axis=1)
    turned = (away / np.where(length, length, 1)[:, None]) @ rotation(vectors.shape[1])
    fit = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
    return np.packbits(turned > 0, axis=1), length, np.where(length, fit, 1)


def distance_bounds(codes: tuple[np.ndarray, np.ndarray, np.ndarray], queries: np.ndarray, center: np.ndarray, certainty: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Estimates of the squared distance from each query (row) to each coded vector (column) and their margins, some queries at a time."""
    bits, length, fit = codes
    turn = rotation(queries.shape[1])
    width = turn.shape[1]
    signs = np.unpackbits(bits, axis=1, count=width).astype(np.float32).T * 2 - 1
    error = certainty * np.sqrt(np.maximum(1 - fit ** 2, 0)) / fit / np.sqrt(width - 1) + 1e-5
    for at in range(0, len(queries), _QUERIES_AT_ONCE):
        away = queries[at:at + _QUERIES_AT_ONCE] - center
        reach = np.linalg.norm(away, axis=1)[:, None]
        turned = (away / np.where(reach, reach, 1)) @ turn
        product = (turned.astype(np.float32) @ signs) / np.sqrt(width) / fit
        scale = 2 * length * reach
        yield length ** 2 + reach ** 2 - scale * product, scale * error


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", certainty: float = 2.5, center_sample: int = 10_000) -> DataFrame:
    """The `k` nearest rows of `vectors` for each row of `queries`: (query_id, rank, id_col, score).

    Nearness is Euclidean distance in double precision, ties go to the smaller id, and a query's own id is
    left out. Vectors that are null, empty, all zero, or hold null or non-finite components take no
    part, nor do null ids; vectors meet only others of their length. With fewer than `k` candidates
    all are returned; without queries or candidates the result is empty. Repeated rows of `vectors` are
    found as often as they occur; a repeated query id is searched once, with its smallest vector.

    Every row is coded with one bit per rotated dimension and two correction scalars, and queries meet only codes. The
    codes give an estimate of each distance with a lower bound. The `k` best estimates are measured exactly, and then
    the vectors whose lower bound is within the largest of these distances. Only measured vectors are fetched. `certainty`
    is the width of the bounds in standard errors. Only the codes' centre is fitted to a sample, of `center_sample` rows.
    Queries and candidates are dealt into groups of bounded size, and each pair of groups is one unit of work.
    """
    points = _usable(vectors, id_col, vector_col).withColumn("content", F.xxhash64("v"))
    asked = _usable(queries, id_col, vector_col).groupBy(F.col("id").alias("query_id")).agg(F.min("v").alias("q"))
    found = stored(_candidates(points, asked, k, certainty, center_sample), "candidates")
    top = lambda *order: F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    best = stored(_measured(found.withColumn("place", top("estimate", "id", "content")).where(F.col("place") <= k), points, asked), "best")
    reach = best.groupBy("query_id").agg(F.when(F.count("*") >= k, F.max("score")).alias("reach"))
    near = F.col("reach").isNull() | (F.col("low") <= F.col("reach") * F.col("reach"))
    rest = found.join(reach, "query_id").where(near).join(best, ["query_id", "id", "content"], "left_anti")
    every = best.unionByName(_measured(rest, points, asked))
    return every.withColumn("rank", top("score", "id")).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def _candidates(points: DataFrame, asked: DataFrame, k: int, certainty: float, center_sample: int) -> DataFrame:
    """Per query the vectors that may be among its `k` nearest, by codes alone: (query_id, id, content, low, estimate)."""
    sample = points.orderBy(F.xxhash64("id"), "id").limit(center_sample).select("v").collect()
    centers = {d: np.mean([r.v for r in sample if len(r.v) == d], axis=0) for d in {len(r.v) for r in sample}}
    parts, groups = (max(1, -(-df.count() // size)) for df, size in ((points, CANDIDATES), (asked, QUERIES)))
    deal = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("v").value_lengths().to_numpy(zero_copy_only=False)
            for dim in np.unique(dims):
                rows = pa.Table.from_batches([batch]).filter(pa.array(dims == dim))
                bits, length, fit = encode(_matrix(rows, "v"), centers.get(int(dim), np.zeros(dim)))
                yield pa.RecordBatch.from_arrays([rows.column("id").combine_chunks(), rows.column("content").combine_chunks(), pa.array(np.full(len(rows), dim, np.int32)),
                                                  pa.array([b.tobytes() for b in bits], pa.binary()), pa.array(length), pa.array(fit)], ["id", "content", "dim", "bits", "length", "fit"])

    def search(asked: pa.Table, among: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0),) * 2]
        if len(asked) and len(among):
            ids, others, content = asked.column("query_id").to_numpy(), among.column("id").to_numpy(), among.column("content").to_numpy()
            _, once = np.unique(np.stack([others, content]), axis=1, return_index=True)
            others, content = others[once], content[once]
            q = _matrix(asked, "q")
            bits = np.frombuffer(b"".join(among.column("bits").to_pylist()), np.uint8).reshape(len(among), -1)[once]
            codes = bits, among.column("length").to_numpy()[once], among.column("fit").to_numpy()[once]
            own = iter(ids)
            for estimates, margins in distance_bounds(codes, q, centers.get(q.shape[1], np.zeros(q.shape[1])), certainty):
                for estimate, margin in zip(estimates, margins):
                    query = next(own)
                    other = others != query
                    limit = np.partition((estimate + margin)[other], k - 1)[k - 1] if other.sum() > k else np.inf
                    near = np.flatnonzero(other & (estimate - margin <= limit))
                    found.append((np.full(len(near), query), others[near], content[near], (estimate - margin)[near], estimate[near]))
        return pa.table(dict(zip(["query_id", "id", "content", "low", "estimate"], map(np.concatenate, zip(*found)))))

    keys = ["dim", "part", "group"]
    left = asked.select("query_id", "q", F.size("q").alias("dim"), deal("query_id", groups).alias("group"), each(parts).alias("part"))
    right = points.select("id", "content", "v").mapInArrow(code, _CODE).select("*", deal("id", parts).alias("part"), each(groups).alias("group"))
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, id long, content long, low double, estimate double")


def _measured(pairs: DataFrame, points: DataFrame, asked: DataFrame) -> DataFrame:
    """Exact distances of `pairs(query_id, id, content)`, whose vectors are fetched by joins."""
    squares = F.zip_with("v", "q", lambda x, y: (x - y) * (x - y))
    score = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    return (pairs.select("query_id", "id", "content").join(points, ["id", "content"]).join(asked, "query_id")
            .select("query_id", "id", "content", score.alias("score")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))


def _usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    plain = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return plain.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    values = table.column(column).combine_chunks()
    flat = pa.concat_arrays([c.flatten() for c in values.chunks]) if isinstance(values, pa.ChunkedArray) else values.flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(table), -1)
