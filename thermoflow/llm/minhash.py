"""MinHash near-copies by tensored banding.

Documents meet in hash tables whose keys are minimum hashes of their word shingles. The keys
of the tables are all pairs from two small collections of keys, so 24 keys of three
minimum hashes each make 144 tables of six. Documents that meet are compared on their full
shingle sets, so every link is exact. Two documents of similarity 0.8 meet with probability
0.9996, more similar ones more surely.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from thermoflow.session import read_table

from .common import stored, words
from .components import components

COLLECTION = 12
HASHES = 3
_MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 63, 2 * COLLECTION * HASHES, dtype=np.uint64) | np.uint64(1)
# Rounds in which each document is compared with one other only, before all that are left.
_SINGLE_ROUNDS = 3
# Minimum hashes of one byte each by which documents are preselected when all that are left are compared.
# At 0.8 or more, fewer than one pair in 5,000 agrees in under 73 % of them.
_BYTES = 512
_SKETCH_MULTIPLIERS = np.random.default_rng(12).integers(1, 1 << 63, _BYTES, dtype=np.uint64) | np.uint64(1)
_SLACK = 0.07
_ROWS_AT_ONCE = 64
_HASHES_AT_ONCE = 1 << 22


def shingles(text: str | None, length: int) -> np.ndarray:
    """Hashes of the text's distinct runs of `length` lower-cased words, sorted; a shorter text is one run."""
    found = words(text)
    if not found:
        return np.zeros(0, np.uint64)
    line = b" ".join(found).lower()
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:max(1, len(found) - length + 1)]
    last = ends[min(length, len(found)) - 1:]
    return np.unique(np.fromiter((xxhash.xxh64_intdigest(line[s:e]) for s, e in zip(starts.tolist(), last.tolist())), np.uint64, len(starts)))


def _keys(hashes: np.ndarray) -> np.ndarray:
    """The two collections of keys of a shingle set, each from a few minimum hashes."""
    lowest = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), 4096):
        lowest = np.minimum(lowest, (hashes[at:at + 4096, None] * _MULTIPLIERS).min(axis=0))
    mixed = (lowest ^ (lowest >> np.uint64(31))).reshape(-1, HASHES) * _MULTIPLIERS[:HASHES]
    return np.bitwise_xor.reduce(mixed ^ (mixed >> np.uint64(29)), axis=1)


def _sketch(hashes: np.ndarray) -> bytes:
    """One byte of each of many minimum hashes: two sets agree in about as many as their similarity says."""
    lowest = np.full(_BYTES, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), 1024):
        lowest = np.minimum(lowest, (hashes[at:at + 1024, None] * _SKETCH_MULTIPLIERS).min(axis=0))
    lowest = (lowest ^ (lowest >> np.uint64(32))) * _MULTIPLIERS[0]
    return (lowest >> np.uint64(56)).astype(np.uint8).tobytes()


def _sketches(docs: DataFrame, length: int) -> DataFrame:
    """(id, size, same, keys) of `docs(id, text)`; `same` identifies the shingle set. Texts without words have no keys."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, same, keys = [], [], []
            for text in batch.column("text"):
                hashes = shingles(text.as_py(), length)
                sizes.append(len(hashes))
                same.append(xxhash.xxh3_128_digest(hashes) if len(hashes) else None)
                keys.append(_keys(hashes).view(np.int64) if len(hashes) else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()),
                                              pa.array(keys, pa.list_(pa.int64()))], ["id", "size", "same", "keys"])
    return docs.mapInArrow(sketch, "id long, size long, same binary, keys array<long>")


def _sets(docs: DataFrame, length: int) -> DataFrame:
    """(id, set, sketch) of `docs(id, text)`: the whole shingle sets, and a short sketch of each."""
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text.as_py(), length) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([f.view(np.int64) for f in found], pa.list_(pa.int64())),
                                              pa.array(map(_sketch, found), pa.binary())], ["id", "set", "sketch"])
    return docs.mapInArrow(full, "id long, set array<long>, sketch binary")


def _promising(percent: int):
    """The rows that may be similar to a row of another group in their table, where it is the first table that both are in."""
    least = (percent / 100 - _SLACK) * _BYTES

    def mark(run: np.ndarray, marked: np.ndarray) -> None:
        for at in range(0, len(run), _ROWS_AT_ONCE):
            some, others = run[at:at + _ROWS_AT_ONCE], run[at + 1:]
            small, large = np.minimum.outer(some["size"], others["size"]), np.maximum.outer(some["size"], others["size"])
            a, b = np.nonzero((some["group"][:, None] != others["group"]) & (100 * small >= percent * large)
                              & (np.arange(len(some))[:, None] <= np.arange(len(others))))
            for part in np.array_split(np.arange(len(a)), len(a) // 50_000 + 1):
                x, y = a[part], b[part]
                first = _first_met(int(run["key"][0]), some["keys"][x], others["keys"][y])
                x, y = x[first], y[first]
                near = (some["sketch"][x] == others["sketch"][y]).sum(axis=1) >= least
                marked[at + x[near]] = marked[at + 1 + y[near]] = True

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.dtype([("key", "i8"), ("first", "i8"), ("size", "i8"), ("group", "i8"), ("keys", "i8", 2 * COLLECTION), ("sketch", "u1", _BYTES)])
        held = np.zeros(0, kind)
        for batch in _then_none(batches):
            if batch is not None:
                new = np.zeros(len(batch), kind)
                for name in ("key", "first", "size", "group"):
                    new[name] = batch.column(name).to_numpy()
                if len(batch):
                    new["keys"] = batch.column("keys").flatten().to_numpy().reshape(len(batch), -1)
                    new["sketch"] = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(len(batch), -1)
                held = np.concatenate((held, new))
            # The last table's rows may go on in the next batch.
            whole = len(held) if batch is None else int(np.searchsorted(held["key"], held["key"][-1])) if len(held) else 0
            ready, held = held[:whole], held[whole:]
            marked = np.zeros(len(ready), bool)
            cuts = [0, *(np.flatnonzero(np.diff(ready["key"])) + 1).tolist(), len(ready)]
            for start, end in pairwise(cuts):
                if end - start > 1:
                    mark(ready[start:end], marked[start:end])
            found = ready[marked]
            yield pa.RecordBatch.from_arrays([*(pa.array(found[name]) for name in ("key", "first", "group")), pa.array(list(found["keys"]), pa.list_(pa.int64()))],
                                             ["key", "first", "group", "keys"])
    return rows


def _first_met(key: int, some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether the table of `key` is the first in which rows with these keys meet."""
    i, j = divmod(key & 255, COLLECTION)
    same = some == others
    return (same[..., :COLLECTION].argmax(axis=-1) == i) & (same[..., COLLECTION:].argmax(axis=-1) == j)


def _joined_groups(percent: int):
    """Links (a, b) between the groups of each table that have similar shingle sets, fewer than the table has groups."""
    def join(table: pa.Table) -> Iterator[tuple[int, int]]:
        group, keys = table["group"].to_numpy().copy(), table["keys"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        sets = table["set"].combine_chunks()
        size = sets.value_lengths().to_numpy().astype(np.int64)
        start = np.cumsum(size) - size
        hashes, places = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        member = np.zeros(len(hashes), bool)
        for a in range(len(group) - 1):
            b = a + 1 + np.flatnonzero((group[a + 1:] != group[a]) & (100 * np.minimum(size[a + 1:], size[a]) >= percent * np.maximum(size[a + 1:], size[a])))
            b = b[_first_met(table["key"][0].as_py(), keys[a], keys[b])]
            member[places[start[a]:start[a] + size[a]]] = True
            for some in np.split(b, np.flatnonzero(np.diff(np.cumsum(size[b]) // _HASHES_AT_ONCE)) + 1) if len(b) else []:
                ends = np.cumsum(size[some])
                both = np.add.reduceat(member[places[np.repeat(start[some] - ends + size[some], size[some]) + np.arange(ends[-1])]], ends - size[some], dtype=np.int64)
                for other in np.unique(group[some[100 * both >= percent * (size[a] + size[some] - both)]]):
                    if other != group[a]:
                        yield int(group[a]), int(other)
                        group[group == other] = group[a]
            member[places[start[a]:start[a] + size[a]]] = False

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in _then_none(batches):
            keys = batch.column("key").to_numpy() if batch is not None else np.zeros(0, np.int64)
            found = []
            if held and (batch is None or len(keys) and keys[0] != held[0].column("key")[0].as_py()):
                found += join(pa.Table.from_batches(held))
                held = []
            for start, end in pairwise([0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]):
                if start and held:
                    found += join(pa.Table.from_batches(held))
                    held = []
                if end > start:
                    held.append(batch.slice(start, end - start))
            yield pa.RecordBatch.from_arrays([pa.array([link[side] for link in found], pa.int64()) for side in (0, 1)], ["a", "b"])
    return links


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The `pairs(a, b)` whose shingle sets have a Jaccard similarity of at least `percent` / 100."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("set").alias(f"_{name}"))
    both = F.size(F.array_intersect("_a", "_b"))
    compared = pairs.join(side("a"), "a").join(side("b"), "b").select(*pairs.columns, both.alias("both"), (F.size("_a") + F.size("_b")).alias("total"))
    return compared.where(100 * F.col("both") >= percent * (F.col("total") - F.col("both"))).select(*pairs.columns)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, percent: int = 80) -> DataFrame:
    """Each document's number of distinct shingles and its group of near-copies: (id_col, n_shingles, component_id).

    Shingles are runs of `shingle_words` lower-cased words; a text with fewer words is one
    shingle. Documents are linked if their sets' Jaccard similarity is at least `percent` / 100.
    component_id is the smallest id reachable through links, the document's own included. Null
    texts and texts without words have no shingles and no links. Repeated rows stay repeated; an
    id with several texts joins their groups. Rows without an id are never linked and get a null
    component. An empty table gives an empty result; other columns are not read.

    Equal sets count as one. Where many documents meet in a table, each is compared with one
    of them per round, and those already in one group are not compared again. The rest are
    preselected by sketches within their table, which keeps one table's sketches in memory.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(_sketches(texts, shingle_words), "sketches")
    usable = sketches.where("same is not null and id is not null")
    distinct = stored(usable.groupBy("same").agg(F.min("id").alias("first"), F.first("size").alias("size"), F.first("keys").alias("keys")), "shingle-sets")

    # Table (i, j) has key i of the first collection with key j of the second; its number is the last byte.
    number = ((F.col("i") - 1) * COLLECTION + F.col("j") - COLLECTION - 1).cast("long")
    key = F.xxhash64(F.element_at("keys", F.col("i")), F.element_at("keys", F.col("j"))).bitwiseAND(-256).bitwiseOR(number)
    keyed = (distinct.select("first", "size", "keys", F.explode(F.sequence(F.lit(1), F.lit(COLLECTION))).alias("i"))
                     .select("first", "size", "keys", "i", F.explode(F.sequence(F.lit(COLLECTION + 1), F.lit(2 * COLLECTION))).alias("j"))
                     .select("first", "size", key.alias("key")))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    met = stored(keyed.join(shared, "key"), "met")
    sets = stored(_sets(texts.join(met.select(F.col("first").alias("id")).distinct(), "id", "left_semi").distinct(), shingle_words), "sets")

    links = usable.join(distinct.select("same", "first"), "same").where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    near = None
    for turn in range(_SINGLE_ROUNDS + 1):
        rows = met.withColumn("group", F.col("first"))
        if near is not None:
            rows = met.join(components(near), F.col("first") == F.col("node"), "left").select("key", "first", "size", F.coalesce("root", "first").alias("group"))
        chosen = F.min_by(F.struct("first", "size", "group"), F.xxhash64("first", F.lit(turn))).alias("other")
        tables = rows.groupBy("key").agg(chosen, F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
        if turn < _SINGLE_ROUNDS:
            pairs = rows.join(tables, "key").where("group <> other.group").select(F.col("first").alias("a"), "size", "other")
            pairs = pairs.where(_may_match("size", "other.size", percent)).groupBy("a").agg(F.min("other.first").alias("b"))
            found = _links(pairs, sets, percent)
        else:
            left = rows.join(tables.select("key"), "key").join(distinct.select("first", "keys"), "first")
            left = left.join(sets.groupBy(F.col("id").alias("first")).agg(F.first("sketch").alias("sketch")), "first")
            likely = (left.select("key", "first", "size", "group", "keys", "sketch").repartition("key").sortWithinPartitions("key")
                          .mapInArrow(_promising(percent), "key long, first long, group long, keys array<long>"))
            whole = stored(likely, "likely").join(sets.select(F.col("id").alias("first"), "set"), "first")
            found = (whole.select("key", "group", "keys", "set").repartition("key").sortWithinPartitions("key")
                          .mapInArrow(_joined_groups(percent), "a long, b long").distinct())
        found = stored(found, "near-links")
        near = found if near is None else near.unionAll(found)
    grouped = components(near.unionAll(links))
    rooted = sketches.join(grouped, F.col("id") == F.col("node"), "left")
    return rooted.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("root", "id").alias("component_id"))


def _may_match(size: str, other: str, percent: int):
    """Whether sets of these sizes can be similar enough at all."""
    return 100 * F.least(size, other) >= percent * F.greatest(size, other)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy group of every document, and whether it is the one to keep."""
    found = near_copies(read_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
