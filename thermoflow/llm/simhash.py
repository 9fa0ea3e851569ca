"""SimHash near-copies: fingerprints that differ in few bits, linked through deletion variants."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from thermoflow.session import read_table

from .common import stored, words
from .components import components

BITS = 64
SEED = 42
_LONG_RUN = 16


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """The text's fingerprint: a bit is set if more than half of the shingle hashes set it.

    Shingles are runs of `shingle_words` lower-cased words, repeats included; a shorter
    text is one shingle, a text without words has fingerprint 0.
    """
    found = words(text)
    if not found:
        return 0
    line = b" ".join(found).lower()
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(found) - shingle_words + 1)
    last = ends[min(shingle_words, len(found)) - 1:].tolist()
    hashed = np.fromiter((xxhash.xxh64_intdigest(line[s:e], SEED) for s, e in zip(starts[:n].tolist(), last)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        ones += np.unpackbits(hashed[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """`simhash` as a column of signed 64-bit numbers; null text counts as empty."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))
    return of(F.coalesce(text, F.lit("")))


def links(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links (a, b) that join all fingerprints within `max_distance` bits of each other.

    `fingerprints` has one column `fp` of distinct values. The bits are cut into so few
    segments that two near fingerprints differ by at most one bit in one of them. Each
    segment is indexed once per bit with that bit blanked, so near fingerprints share
    a key; all members of a key are then compared in full. Groups of many near
    fingerprints return a spanning forest of their links instead of all pairs, so the
    connected components are those of the full link graph.
    """
    cuts = np.linspace(0, BITS, max_distance // 2 + 2).astype(int)
    keys = []
    for low, high in zip(cuts, cuts[1:]):
        segment = ((1 << int(high)) - 1) ^ ((1 << int(low)) - 1)
        for bit in range(low, high):
            mask = segment & ~(1 << int(bit))
            keys.append(F.xxhash64(F.lit(int(bit)), F.col("fp").bitwiseAND(F.lit(_signed(mask)))))
    variants = fingerprints.select(F.explode(F.array(*keys)).alias("key"), "fp")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, fp in _whole_runs(batches):
            a, b = _linked(key, fp, max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return variants.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Each document's fingerprint and its group of near-copies: (id_col, fp, component_id).

    component_id is the smallest id that is reachable through links between fingerprints
    of at most `max_distance` differing bits, the document's own id included. Texts that
    are null, empty or without words share fingerprint 0. Repeated rows stay repeated. A null id
    is never the smallest of a group unless the group has no other. An empty table gives
    an empty result; other columns are not read.
    """
    marked = stored(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")), "fingerprints")
    distinct = marked.groupBy("fp").agg(F.min("id").alias("first"))
    found = components(links(distinct.select("fp"), max_distance))
    rooted = stored(distinct.join(found, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root")), "groups")
    groups = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("fp", "component_id")
    return marked.join(groups, "fp").select(F.col("id").alias(id_col), "fp", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-copy group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted (key, fp) rows, regrouped so that no key is split between two yields."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        key, fp = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if not len(key):
            continue
        last = int(np.searchsorted(key, key[-1]))
        if last or (held and held[-1][0][-1] != key[0]):
            held.append((key[:last], fp[:last]))
            yield tuple(np.concatenate(x) for x in zip(*held))
            held = []
        held.append((key[last:], fp[last:]))
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))


def _linked(key: np.ndarray, fp: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal keys: all pairs of short runs, a spanning forest of long ones."""
    starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    sizes = np.diff(np.append(starts, len(key)))
    short = np.repeat(sizes <= _LONG_RUN, sizes)
    found = []
    for gap in range(1, min(_LONG_RUN, len(key))):
        same = np.flatnonzero((key[gap:] == key[:-gap]) & short[gap:])
        if not len(same):
            break
        near = same[np.bitwise_count((fp[same] ^ fp[same + gap]).view(np.uint64)) <= max_distance]
        found.append((fp[near], fp[near + gap]))
    for start, size in zip(starts[sizes > _LONG_RUN], sizes[sizes > _LONG_RUN]):
        found.append(_forest(fp[start:start + size], max_distance))
    if not found:
        return fp[:0], fp[:0]
    return tuple(np.concatenate(x) for x in zip(*found))


def _forest(fp: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links among `fp`: each value is reached once from a near one."""
    rest, parents, children = fp, [], []
    while len(rest):
        reached, rest = [rest[:1]], rest[1:]
        while reached and len(rest):
            front = reached.pop()
            for x in front:
                near = np.bitwise_count((rest ^ x).view(np.uint64)) <= max_distance
                if near.any():
                    new, rest = rest[near], rest[~near]
                    parents.append(np.full(len(new), x))
                    children.append(new)
                    reached.append(new)
                if not len(rest):
                    break
    if not parents:
        return fp[:0], fp[:0]
    return np.concatenate(parents), np.concatenate(children)
