"""Line dedup: find lines that recur across documents and return what to keep as bitmaps."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from thermoflow.session import read_table

from .common import stored, unused, utf8

_SPACE = b" \t\n\r\x0b\x0c"


def line_key(line: bytes) -> bytes:
    """What makes two lines the same: outer ASCII white space and the case of A-Z don't count."""
    return line.strip(_SPACE).lower()


def pack_bitmap(keep: np.ndarray) -> bytes:
    """A compressed bitmap of booleans."""
    return zlib.compress(np.packbits(keep).tobytes(), 1)


def unpack_bitmap(packed: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8), count=n).astype(bool)


def kept_text(text: str | None, keep: bytes | None) -> bytes:
    """The text's lines that the bitmap keeps, joined by line ends; all of them without a bitmap."""
    if keep is None:
        return utf8(text)
    lines = utf8(text).split(b"\n")
    return b"\n".join([line for line, kept in zip(lines, unpack_bitmap(keep, len(lines))) if kept])


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10, min_chars: int = 1,
                 keep_first: bool = False) -> DataFrame:
    """Bitmaps of the lines to keep, for every document that loses a line.

    Lines found in at least `min_docs` documents are dropped from all of them, or, with
    `keep_first`, from all places but the first in order of document and line. Lines whose
    key is shorter than `min_chars` code points always stay. Returns (id_col, text_hash, n_lines,
    n_dropped, keep): a document is known by its id and the hash of its text, so rows that repeat
    a document count once, and two texts under one id, or under none, are two documents. Null and
    empty texts are one empty line. No text is shuffled: hashes are dealt by range of (line,
    document) and sorted, and each task streams over its lines and counts documents. A line
    with very many documents spans several tasks, whose counts are added up.
    """
    columns = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_hash"), F.col(text_col).alias("text"))
    lines = stored(columns.mapInArrow(_line_rows(min_chars), "line binary, id long, text_hash long, at int, n_lines int"), "lines")
    dealt = lines.select("line", "id", "text_hash", "at").repartitionByRange("line", "id", "text_hash").sortWithinPartitions("line", "id", "text_hash", "at")
    runs = dealt.mapInArrow(_document_counts(min_docs), "line binary, docs long, id long, text_hash long, at int")
    first = F.min(F.struct("id", "text_hash", "at")).alias("first")
    common = stored(runs.groupBy("line").agg(F.sum("docs").alias("docs"), first).where(F.col("docs") >= min_docs).select("line", "first"), "common-lines")
    dropped = lines.join(common, "line")
    if keep_first:
        dropped = dropped.where(~F.struct("id", "text_hash", "at").eqNullSafe(F.col("first")))
    bitmap = F.udf(lambda n, gone: _without(n, gone), "binary")
    return (dropped.groupBy("id", "text_hash").agg(F.max("n_lines").alias("n_lines"), F.collect_set("at").alias("gone"))
            .select(F.col("id").alias(id_col), "text_hash", "n_lines", F.size("gone").alias("n_dropped"), bitmap("n_lines", "gone").alias("keep")))


def with_keep(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text", name: str = "keep") -> DataFrame:
    """`docs` with each document's bitmap as column `name`, null where all lines stay."""
    key, text_hash = unused(docs, "_id", "_hash")
    right = bitmaps.select(F.col(id_col).alias(key), F.col("text_hash").alias(text_hash), F.col("keep").alias(name))
    same = F.col(id_col).eqNullSafe(F.col(key)) & (F.xxhash64(F.coalesce(text_col, F.lit(""))) == F.col(text_hash))
    return docs.join(right, same, "left").drop(key, text_hash)


def without_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rules) -> DataFrame:
    """`docs` with its columns as they were, but for the dropped lines (see `keep_bitmaps`); null texts stay null."""
    keep, = unused(docs, "_keep")
    kept = with_keep(docs, keep_bitmaps(docs, id_col, text_col, **rules), id_col, text_col, keep)
    return kept.withColumn(text_col, F.when(F.col(keep).isNull(), F.col(text_col)).otherwise(_kept(F.col(text_col), F.col(keep)))).select(*docs.columns)


def line_dedup_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many of them recur in 10 or more documents, and the SHA-256 of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = _digest(F.col("text"), F.col("keep"))
    return with_keep(docs, keep_bitmaps(docs)).select("doc_id", digest.alias("d")).select("doc_id", "d.*")


def _kept(text: Column, keep: Column) -> Column:
    @F.pandas_udf("string")
    def of(texts: pd.Series, keeps: pd.Series) -> pd.Series:
        return pd.Series([None if k is None else kept_text(t, k).decode("utf-8", "replace") for t, k in zip(texts, keeps)], dtype=object)
    return of(text, keep)


def _digest(text: Column, keep: Column) -> Column:
    @F.pandas_udf("n_lines long, n_dropped long, kept_sha256 string")
    def of(texts: pd.Series, keeps: pd.Series) -> pd.DataFrame:
        rows = []
        for t, k in zip(texts, keeps):
            n = utf8(t).count(b"\n") + 1
            rows.append((n, 0 if k is None else n - int(unpack_bitmap(k, n).sum()), hashlib.sha256(kept_text(t, k)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_lines", "n_dropped", "kept_sha256"])
    return of(text, keep)


def _without(n: int, gone: list[int]) -> bytes:
    keep = np.ones(n, bool)
    keep[gone] = False
    return pack_bitmap(keep)


def _line_rows(min_chars: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per line that may be dropped: hash of its key, document, position."""
        for batch in batches:
            keys, docs, places, sizes = [], [], [], []
            for doc, text in enumerate(batch.column(2).to_pylist()):
                lines = utf8(text).split(b"\n")
                for at, line in enumerate(lines):
                    key = line_key(line)
                    if len(key) >= min_chars and (min_chars < 2 or len(key.decode("utf-8", "replace")) >= min_chars):
                        keys.append(xxhash.xxh3_128_digest(key))
                        docs.append(doc)
                        places.append(at)
                        sizes.append(len(lines))
            docs = pa.array(docs, pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), batch.column(0).take(docs), batch.column(1).take(docs), pa.array(places, pa.int32()), pa.array(sizes, pa.int32())],
                                             ["line", "id", "text_hash", "at", "n_lines"])
    return rows


def _document_counts(min_docs: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stream over sorted rows; per line its documents here and its first place.

        Lines with too few documents are left out unless they are the task's first or
        last, which may go on in another task.
        """
        names = ["line", "docs", "id", "text_hash", "at"]
        row = lambda *r: pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(r, (pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32()))], names)
        run, document, outermost = None, None, True
        for batch in batches:
            for line, *place in zip(*(c.to_pylist() for c in batch.columns)):
                if run is None or line != run[0]:
                    if run is not None:
                        if outermost or run[1] >= min_docs:
                            yield row(*run)
                        outermost = False
                    run, document = [line, 0, *place], None
                if place[:2] != document:
                    run[1] += 1
                    document = place[:2]
        if run is not None:
            yield row(*run)
    return rows
