"""Token-id files: frequency-ranked ids in bytes of variable number, with separate control bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from thermoflow.session import fresh_dir, read_table

from .common import running_offsets, stored
from .tokens import default_tokenizer, encoder

#: For each control byte, the bytes that its four values take (two bits each: 0 for one byte, 3 for four).
_SIZES = np.array([[(c >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for c in range(256)], np.uint8)
#: The bits of a value that takes so many bytes.
_MASKS = np.array([(1 << 8 * size) - 1 for size in range(5)], "<u4")


def pack_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Code unsigned 32-bit values as (control bytes, data bytes)."""
    values = np.ascontiguousarray(values, "<u4")
    size = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[:len(values)] = size - 1
    return (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8).tobytes(), data.tobytes()


def unpack_values(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The `n` values that `pack_values` coded."""
    size = _SIZES[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    start = np.cumsum(size, dtype=np.int64) - size
    from_each_byte = np.ndarray(len(data), "<u4", data + bytes(3), strides=(1,))
    return from_each_byte.take(start) & _MASKS.take(size)


def write_token_file(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, end: int = 1) -> None:
    """Encode every whole text, append the id `end` and write the ids below `path` in order of `id_col`.

    The folder holds two tables. `ranks` lists the ids from the most frequent one down. `ids` has a
    row for each document with its count of ids and its ranks, so that frequent ids take one byte,
    and the document's place: file part and position within the part. Null texts count as empty;
    a null id comes first; rows with equal ids follow each other in any, but one fixed order. An empty
    table gives empty tables. The path must not exist yet.
    """
    tokenizer = tokenizer or default_tokenizer()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = [], []
            for ids in encoder(tokenizer).encode(batch.column(1), end):
                found.append(_narrow(ids).tobytes())
                sizes.append(len(ids))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary()), pa.array(sizes, pa.int64())], ["id", "ids", "n"])

    encoded = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col)).mapInArrow(encode, "id long, ids binary, n long"), "ids")
    counts = encoded.select("ids", "n").mapInArrow(_count_ids, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    by_rank = [r.token for r in counts.orderBy(F.desc("n"), "token").select("token").collect()]  # at most the vocabulary
    spark = docs.sparkSession
    spark.createDataFrame(list(enumerate(by_rank)), "rank long, token long").coalesce(1).write.parquet(f"{path}/ranks")
    ranks = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = batch.column(2).to_pylist()
            packed = [pack_values(ranks[_widen(x, n)]) for x, n in zip(batch.column(1).to_pylist(), sizes)]
            places = at + np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
            at = int(places[-1])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array([c for c, _ in packed], pa.binary()), pa.array([d for _, d in packed], pa.binary()),
                                              pa.array([part] * len(sizes), pa.int32()), pa.array(places[:-1])], ["id", "n", "control", "data", "part", "at"])

    ordered = encoded.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(pack, "id long, n long, control binary, data binary, part int, at long").write.parquet(f"{path}/ids")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: (id, start, ids), `start` counting the ids of all documents before it."""
    rows = spark.read.schema("id long, n long, control binary, data binary, part int, at long").parquet(f"{path}/ids")
    tokens = np.array([r.token for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], "<u4")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens[unpack_values(c, d, n)].tobytes() for n, c, d in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(4), batch.column(5), pa.array(found, pa.binary())], ["id", "part", "at", "ids"])

    found = rows.mapInArrow(unpack, "id long, part int, at long, ids binary")
    return found.join(running_offsets(rows, "part", "n"), "part").select("id", (F.col("before") + F.col("at")).alias("start"), "ids")


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents, read them back, and return each one's place, count and CRC-32."""
    path = fresh_dir(spark, "token-file")
    write_token_file(read_table(spark, data_dir, "documents"), path)
    back = read_token_file(spark, path)
    return back.select(F.col("id").alias("doc_id"), "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def _narrow(ids: np.ndarray) -> np.ndarray:
    return ids.astype("<u2") if ids.max() < 1 << 16 else ids


def _widen(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, "<u2" if len(data) == 2 * n else "<u4")


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for data, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            new = np.bincount(_widen(data, n), minlength=len(total))
            new[:len(total)] += total
            total = new
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int64)), pa.array(total[seen])], ["token", "n"])
