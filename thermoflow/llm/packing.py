"""Packing documents into fixed-length sequences by solving for repeated length patterns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from thermoflow.session import read_table

from .common import running_offsets, stored
from .tokens import default_tokenizer, encoder

_CLASSES = 256
#: Neighbouring pieces are placed together as long as they fill at most this share of a window.
_RUN = 1 / 8


def patterns(classes: int = _CLASSES) -> np.ndarray:
    """Ways to fill a window of `classes` units with pieces of one or two lengths, one row each.

    Column i counts the pieces of i + 1 units.
    """
    found = []
    for a in range(1, classes + 1):
        for k in range(1, classes // a + 1):
            rest = classes - a * k
            if not rest:
                found.append({a: k})
            found += [{a: k, b: rest // b} for b in range(a + 1, rest + 1) if rest % b == 0]
    out = np.zeros((len(found), classes))
    for row, lengths in enumerate(found):
        for length, count in lengths.items():
            out[row, length - 1] = count
    return out


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, np.abs(b).max()) * np.abs(a).max()
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[active] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= tolerance:
            break
        active[best] = True
        while True:
            s = np.zeros_like(x)
            s[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (s <= 0)
            if not low.any():
                x = s
                break
            step = np.min(x[low] / np.maximum(x[low] - s[low], 1e-300))
            x = x + step * (s - x)
            active &= x > tolerance * 1e-3
            x[~active] = 0
    return x


def plan(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and how often to repeat each, so that all pieces of `histogram` have a place.

    Solves for the repeat counts of full patterns, rounds them down to what the histogram
    holds, and packs the remaining pieces greedily, largest first.
    """
    left = histogram.astype(np.int64).copy()
    used, times = [], []
    if left.sum() > 0:
        known = patterns(len(left))
        solved = nonnegative_least_squares(known.T, left.astype(float))
        for row in np.argsort(-solved, kind="stable")[:np.count_nonzero(solved)]:
            pattern = known[row].astype(np.int64)
            n = min(int(solved[row] + 1e-6), int((left[pattern > 0] // pattern[pattern > 0]).min()))
            if n:
                left -= n * pattern
                used.append(pattern)
                times.append(n)
    while left.any():
        pattern, space = np.zeros_like(left), len(left)
        for length in range(len(left), 0, -1):
            pattern[length - 1] = n = min(left[length - 1], space // length)
            space -= n * length
        n = int((left[pattern > 0] // pattern[pattern > 0]).min())
        left -= n * pattern
        used.append(pattern)
        times.append(n)
    return np.array(used, np.int64).reshape(-1, len(left)), np.array(times, np.int64)


def packed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 4096, tokenizer: str | None = None, end: int = 2) -> DataFrame:
    """Place every token of every whole text in sequences of at most `length` tokens.

    Returns one row per piece: (id_col, start, length, ids_crc32, doc_tokens, sequence_id, offset), with the CRC-32
    of its ids as little-endian 32-bit numbers. A text's ids are followed by `end`; null counts as
    empty, and repeated rows are packed each. Long documents are cut into full windows and a rest; short
    neighbours are placed together, as one piece. Lengths fall into 256 classes; the driver sees only how many pieces each class has, and
    finds patterns of classes that fill a window. A piece takes its place by its rank within its class,
    which is a count over stored partitions, so a class of any size is spread over all tasks.
    An empty table gives an empty result.
    """
    tokenizer = tokenizer or default_tokenizer()
    unit = -(-length // _CLASSES)
    classes = -(-length // unit)
    columns = ["id", "start", "length", "ids_crc32", "doc_tokens", "class", "part", "rank", "at"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        part, ranks = TaskContext.get().partitionId(), np.zeros(classes + 1, np.int64)
        for batch in batches:
            rows, run, held = [], [], 0

            def place() -> None:
                kind = -(-held // unit)
                rows.extend((*piece, kind, part, ranks[kind], at) for at, piece in enumerate(run))
                ranks[kind] += 1

            for doc, ids in enumerate(encoder(tokenizer).encode(batch.column(1), end)):
                for start in range(0, len(ids), length):
                    piece = ids[start:start + length]
                    if run and held + len(piece) > length * _RUN:
                        place()
                        run, held = [], 0
                    run.append((doc, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
                    held += len(piece)
            if run:
                place()
            values = np.array(rows, np.int64).reshape(-1, len(columns)).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(values[0])), *map(pa.array, values[1:])], columns)

    kind = dict(docs.select(id_col).dtypes)[id_col]
    pieces = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col)).mapInArrow(cut, f"id {kind}, " + ", ".join(f"{c} long" for c in columns[1:])), "pieces")
    histogram = np.zeros(classes, np.int64)
    for row in pieces.where("at = 0").groupBy("class").count().collect():
        histogram[row["class"] - 1] = row["count"]
    place = _places(*plan(histogram))
    ranked = pieces.withColumn("_one", (F.col("at") == 0).cast("int"))
    before = running_offsets(ranked, "part", "_one", ["class"])
    placed = pieces.join(before, ["class", "part"]).withColumn("_place", place("class", F.col("before") + F.col("rank"))).select(*columns[:5], "at", "_place.*")
    earlier = Window.partitionBy("sequence_id").orderBy("slot", "at").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(F.col("id").alias(id_col), *columns[1:5], "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens."""
    return packed(read_table(spark, data_dir, "documents"))


def _places(used: np.ndarray, times: np.ndarray):
    """A column function from (class, rank within the class) to (sequence_id, slot).

    Sequences are numbered pattern by pattern. The tables it carries have one entry for each
    pattern and class, whatever the number of pieces.
    """
    first = np.concatenate(([0], np.cumsum(times)))
    slots = np.cumsum(used, axis=1) - used
    tables = {}
    for kind in range(used.shape[1]):
        rows = np.flatnonzero(used[:, kind])
        tables[kind + 1] = rows, np.concatenate(([0], np.cumsum(used[rows, kind] * times[rows])))

    @F.pandas_udf("sequence_id long, slot long")
    def of(kinds: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(kinds), 2), np.int64)
        for kind in np.unique(kinds):
            at = np.flatnonzero(kinds == kind)
            rows, ends = tables[kind]
            found = np.searchsorted(ends, ranks.to_numpy()[at], "right") - 1
            row, rest = rows[found], ranks.to_numpy()[at] - ends[found]
            each = used[row, kind - 1]
            out[at, 0], out[at, 1] = first[row] + rest // each, slots[row, kind - 1] + rest % each
        return pd.DataFrame(out, columns=["sequence_id", "slot"])
    return of
