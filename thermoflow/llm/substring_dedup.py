"""Substring dedup: remove passages that an earlier document has, found with suffix automata."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from thermoflow.session import read_table

from .common import stored, utf8, words

#: Words of an anchor; a power of two.
ANCHOR = 16
#: An anchor with more different surroundings than this is resolved window by window.
CROWDED = 2_000
_BYTES_AT_ONCE = 1 << 22
_P = np.uint64(0x9E3779B97F4A7C15)
_P_INVERSE = np.uint64(pow(int(_P), -1, 1 << 64))


class SuffixAutomaton:
    """Recognises every run of words of the texts added so far."""

    def __init__(self):
        self._next: list[dict] = [{}]
        self._link, self._length = [-1], [0]

    def add(self, text: list) -> None:
        last = 0
        for word in text:
            last = self._extend(last, word)

    def _extend(self, last: int, word) -> int:
        nexts, links, lengths = self._next, self._link, self._length
        known = nexts[last].get(word)
        if known is not None and lengths[known] == lengths[last] + 1:
            return known
        if known is None:
            state = len(nexts)
            nexts.append({})
            links.append(0)
            lengths.append(lengths[last] + 1)
        else:
            state = -1
        at = last
        while at >= 0 and word not in nexts[at]:
            nexts[at][word] = state
            at = links[at]
        if at < 0:
            return state
        target = nexts[at][word]
        if lengths[target] == lengths[at] + 1:
            links[state] = target
            return state
        copy = len(nexts)
        nexts.append(dict(nexts[target]))
        links.append(links[target])
        lengths.append(lengths[at] + 1)
        links[target] = copy
        while at >= 0 and nexts[at].get(word) == target:
            nexts[at][word] = copy
            at = links[at]
        if state < 0:
            return copy
        links[state] = copy
        return state

    def matches(self, text: list) -> Iterator[int]:
        """Matching statistics: for each word, how long a run that ends with it is known."""
        nexts, links, lengths = self._next, self._link, self._length
        at = length = 0
        for word in text:
            while at and word not in nexts[at]:
                at = links[at]
                length = lengths[at]
            if word in nexts[at]:
                at = nexts[at][word]
                length += 1
            yield length


def spans(lengths: Iterator[int], least: int) -> list[tuple[int, int]]:
    """Maximal spans (start, end) covered by matches of at least `least` words."""
    out: list[tuple[int, int]] = []
    for at, length in enumerate(lengths):
        if length >= least:
            start = at + 1 - least
            if out and start <= out[-1][1]:
                out[-1] = out[-1][0], at + 1
            else:
                out.append((start, at + 1))
    return out


def anchors(texts: list[str | None], least: int) -> tuple[np.ndarray, ...]:
    """Where passages of the texts could be shared: (text, start, windows, anchor, passage).

    Each window of `least` words is represented by its run of 16 words with the lowest hash. Windows that
    share a representative form a passage, given by its start, number of windows, the representative's hash and
    the hash of all its words. Equal windows have equal anchors, whatever surrounds them.
    """
    data = b" ".join(map(utf8, texts)) + b" "
    ends_of_text = np.cumsum([len(utf8(t)) + 1 for t in texts])
    raw = np.frombuffer(data, np.uint8)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    start = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    end = np.flatnonzero(space & np.concatenate(([False], ~space[:-1])))
    value = _hashes(raw, start, end)
    text = np.searchsorted(ends_of_text, start, "right")
    first = np.searchsorted(text, np.arange(len(texts)))
    none = np.zeros(0, np.int64)
    if len(value) < least:
        return none, none, none, none, none
    run, size = value, 1
    while size < ANCHOR:
        run, size = _mixed(run[:-size] * _P + run[size:]), size * 2
    # The lowest run of each window and its place; of equal runs the leftmost.
    low, place = run, np.arange(len(run))
    across, width = least - ANCHOR + 1, 1
    while width < across:
        shift = min(width, across - width)
        later = low[shift:] < low[:-shift]
        place = np.where(later, place[shift:], place[:-shift])
        low = np.where(later, low[shift:], low[:-shift])
        width += shift
    whole = np.flatnonzero(text[:len(low)] == text[least - 1:])
    chosen = place[whole]
    if not len(chosen):
        return none, none, none, none, none
    begin = np.flatnonzero(np.concatenate(([True], (chosen[1:] != chosen[:-1]) | (np.diff(whole) != 1))))
    windows = np.diff(np.append(begin, len(chosen)))
    a, p = whole[begin], chosen[begin]
    passage = _hashes(value, a, a + windows + least - 1) ^ (p - a).astype(np.uint64)
    return text[a], a - first[text[a]], windows, run[p].view(np.int64), passage.view(np.int64)


def repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 50) -> DataFrame:
    """Spans of at least `least` words that a document with a smaller id has too: (id, start, end) in words.

    Spans of one document may overlap; together they cover each window that also starts in an
    earlier document, and nothing else. Null texts have no words, null ids take no part; rows with the same
    id are one document. An empty table gives no spans.

    Documents meet through anchors (see `anchors`). Equal passages around an anchor are one reference text, whose later
    copies are repeated in full. Where an anchor has different surroundings, the reference texts form a shard
    in order of their documents: each is streamed through the automaton of those before it, then added. An anchor with more than
    `CROWDED` surroundings would make a shard too large; its windows are grouped by hash instead.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for some, chunk in _chunks(batch.column(1).to_pylist()):
                text, start, windows, anchor, passage = anchors(chunk, least)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (anchor, passage, ids[some][text], start, windows))), ["anchor", "passage", "id", "start", "windows"])

    found = stored(texts.mapInArrow(find, "anchor long, passage long, id long, start long, windows long"), "anchors")
    # Small tables are stored before they are joined, so that Spark can split a very common anchor.
    shared = stored(found.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"), (F.min("passage") != F.max("passage")).alias("differ"))
                    .where("low < high").select("anchor", "differ"), "shared-anchors")
    met = stored(found.join(shared, "anchor"), "shared")
    owners = stored(met.groupBy("anchor", "passage").agg(F.min("id").alias("owner")), "owners")
    owned = stored(met.join(owners, ["anchor", "passage"]), "passages")
    copies = owned.where("id > owner").select("id", "start", (F.col("start") + F.col("windows") + least - 1).alias("end"))

    references = owned.where("id = owner and differ")
    crowded = references.groupBy("anchor").agg((F.count("*") > CROWDED).alias("crowded"))
    wanted = references.join(crowded, "anchor").groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "windows", "crowded")).alias("wanted"))
    passages = stored(texts.join(wanted, "id").mapInArrow(_passages(least), "anchor long, crowded boolean, id long, start long, passage binary"), "references")
    partly = (passages.where("not crowded").repartition("anchor").sortWithinPartitions("anchor", "id", "start")
              .mapInArrow(_streamed(least), "id long, start long, end long"))

    single = passages.where("crowded").mapInArrow(_windows(least), "window binary, id long, start long")
    earliest = single.groupBy("window").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    alone = single.join(earliest, "window").where("id > low").select("id", "start", (F.col("start") + least).alias("end"))
    return copies.unionByName(partly).unionByName(alone)


def removed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many stand in a passage of 50 words that an earlier document has, and the SHA-256 of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    gone = repeated(docs).groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("gone"))
    return docs.join(gone, docs["doc_id"] == gone["id"], "left").select("doc_id", _digest(F.col("text"), F.col("gone")).alias("d")).select("doc_id", "d.*")


def without_spans(text: str | None, gone) -> tuple[list[bytes], int]:
    """The words outside the spans (start, end), and the number of all words."""
    found = words(text)
    if gone is None or not len(gone):
        return found, len(found)
    change = np.zeros(len(found) + 1, np.int64)
    at = np.array([(g["start"], g["end"]) for g in gone])
    np.add.at(change, at[:, 0], 1)
    np.add.at(change, at[:, 1], -1)
    return [found[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)], len(found)


def _digest(text: Column, gone: Column) -> Column:
    @F.pandas_udf("n_words long, n_removed long, kept_sha256 string")
    def of(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for t, g in zip(texts, spans):
            kept, n = without_spans(t, g)
            rows.append((n, n - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256"])
    return of(text, gone)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each slice of `values` that doesn't depend on where the slice lies."""
    n = len(values) + 1
    powers, back = (np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n - 1, p)))) for p in (_P, _P_INVERSE))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[:-1])))
    return _mixed((sums[end] - sums[start]) * back[start])


def _chunks(texts: list[str | None]) -> Iterator[tuple[slice, list[str | None]]]:
    """Slices of neighbouring texts, a few MB each; longer texts stand alone."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= _BYTES_AT_ONCE or i == len(texts) - 1:
            yield slice(begin, i + 1), texts[begin:i + 1]
            begin, size = i + 1, 0


def _passages(least: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words of the wanted passages."""
        names = ["anchor", "crowded", "id", "start", "passage"]
        types = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            out = []
            for key, text, wanted in zip(*(batch.column(n).to_pylist() for n in ("id", "text", "wanted"))):
                found = words(text)
                out += [(w["anchor"], w["crowded"], key, w["start"], b" ".join(found[w["start"]:w["start"] + w["windows"] + least - 1])) for w in wanted]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], names)
    return rows


def _streamed(least: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Spans of each passage that the automaton of its anchor's earlier documents knows."""
        anchor = doc = automaton = None
        waiting: list[list[bytes]] = []
        for batch in batches:
            out = []
            for key, of, start, passage in zip(*(batch.column(n).to_pylist() for n in ("anchor", "id", "start", "passage"))):
                if key != anchor:
                    anchor, automaton, waiting = key, SuffixAutomaton(), []
                elif of != doc:
                    for text in waiting:
                        automaton.add(text)
                    waiting = []
                doc, text = of, passage.split()
                out += [(of, start + a, start + b) for a, b in spans(automaton.matches(text), least)]
                waiting.append(text)
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.int64()) for i in range(3)], ["id", "start", "end"])
    return rows


def _windows(least: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each window of the passages by a 128-bit hash."""
        for batch in batches:
            out = []
            for of, start, passage in zip(*(batch.column(n).to_pylist() for n in ("id", "start", "passage"))):
                text = passage.split()
                out += [(xxhash.xxh3_128_digest(b" ".join(text[i:i + least])), of, start + i) for i in range(len(text) - least + 1)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate((pa.binary(), pa.int64(), pa.int64()))], ["window", "id", "start"])
    return rows
