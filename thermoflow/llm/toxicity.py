"""Toxicity: a bidirectional gated recurrent network over word and character evidence, in numpy."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from thermoflow.session import read_table

from .common import words

WINDOW, STRIDE = 32, 16
HIDDEN = 8
#: Texts with at least this score count as toxic.
THRESHOLD = 0.3
#: Length of the word beginnings and endings (negative) that are read beside whole words.
PARTS = (3, 4, 5, 6, -4)
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_REMEMBERED = 1_000_000
_WORDS_AT_ONCE = 1 << 18


def units(word: bytes) -> list[str | None]:
    """The word's letters in lower case, and its beginnings and endings where it is longer."""
    letters = _NOT_LETTERS.sub("", word.decode("utf-8", "replace").lower())
    return [letters or None, *((f"{k}{letters[:k] if k > 0 else letters[k:]}" if len(letters) > abs(k) else None) for k in PARTS)]


class Evidence:
    """How much more often words and word parts occur in toxic documents than in others."""

    def __init__(self, texts: Iterable[list[bytes]], labels: Iterable[int]):
        seen, total = (Counter(), Counter()), [0, 0]
        for text, label in zip(texts, labels):
            seen[label].update({u for word in set(text) for u in units(word)})
            total[label] += 1
        usual = np.log((total[1] + 1) / (total[0] + 1))
        self.weight = {u: w for u in seen[1].keys() | seen[0].keys()
                       if u and seen[0][u] + seen[1][u] > 2 and abs(w := float(np.log((seen[1][u] + 0.5) / (seen[0][u] + 0.5 / np.exp(usual))) - usual)) > 0.3}
        self._rows: dict[bytes, int] = {}
        self._table = np.zeros((1024, 1 + len(PARTS)), np.float32)

    def __getstate__(self) -> dict:
        return {"weight": self.weight}

    def __setstate__(self, state: dict) -> None:
        self.weight, self._rows, self._table = state["weight"], {}, np.zeros((1024, 1 + len(PARTS)), np.float32)

    def of(self, text: list[bytes]) -> np.ndarray:
        """One row of evidence for each word; zero where nothing is known."""
        rows = self._rows
        new = [w for w in set(text) if w not in rows]
        if new and len(rows) + len(new) > _REMEMBERED:
            rows.clear()
            new = list(set(text))
        while len(rows) + len(new) > len(self._table):
            self._table = np.concatenate((self._table, np.zeros_like(self._table)))
        for word in new:
            rows[word] = at = len(rows)
            self._table[at] = [self.weight.get(u, 0.0) / 3 for u in units(word)]
        return self._table[np.fromiter(map(rows.__getitem__, text), np.int64, len(text))]


def window_starts(n: int) -> np.ndarray:
    """Starts of overlapping windows that cover `n` words; the last one ends with the text."""
    if n <= WINDOW:
        return np.zeros(1, np.int64)
    return np.append(np.arange(0, n - WINDOW, STRIDE), n - WINDOW)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Two gated recurrent layers, one per direction, with attention pooling and one output."""

    def __init__(self, inputs: int, hidden: int = HIDDEN, seed: int = 7):
        draw = np.random.default_rng(seed)
        shapes = {"att": (2 * hidden, hidden), "query": (hidden,), "out": (2 * hidden,), "bias": (1,)}
        for way in "fb":
            shapes |= {f"x{way}": (inputs, 3 * hidden), f"h{way}": (hidden, 3 * hidden), f"c{way}": (3 * hidden,)}
        self.hidden = hidden
        self.weights = {k: draw.normal(0, 0.3, s) if k != "bias" and k[0] != "c" else np.zeros(s) for k, s in shapes.items()}

    def forward(self, x: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Logits of windows `x` (time, window, input); `keep` receives what training needs."""
        w, n = self.weights, self.hidden
        states = np.empty((*x.shape[:2], 2 * n), x.dtype)
        for way, at in (("f", slice(0, n)), ("b", slice(n, 2 * n))):
            h = np.zeros((x.shape[1], n), x.dtype)
            for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
                a, u = x[t] @ w["x" + way] + w["c" + way], h @ w["h" + way]
                gates = 1 / (1 + np.exp(-(a[:, :2 * n] + u[:, :2 * n])))
                z, r = gates[:, :n], gates[:, n:]
                new = np.tanh(a[:, 2 * n:] + r * u[:, 2 * n:])
                if keep is not None:
                    keep[way, t] = h, u, z, r, new
                h = new + z * (h - new)
                states[t, :, at] = h
        hidden = np.tanh(states @ w["att"])
        share = hidden @ w["query"]
        share = np.exp(share - share.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tb,tbn->bn", share, states)
        if keep is not None:
            keep["pool"] = states, hidden, share, pooled
        return pooled @ w["out"] + w["bias"]

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss."""
        w, n, keep = self.weights, self.hidden, {}
        error = (_sigmoid(self.forward(x, keep)) - y) / len(y)
        states, hidden, share, pooled = keep["pool"]
        g = {k: np.zeros_like(v) for k, v in w.items()}
        g["out"], g["bias"] = pooled.T @ error, error.sum(keepdims=True)
        to_pooled = error[:, None] * w["out"]
        to_share = np.einsum("bn,tbn->tb", to_pooled, states)
        to_score = share * (to_share - (share * to_share).sum(axis=0))
        g["query"] = np.einsum("tb,tbn->n", to_score, hidden)
        to_hidden = to_score[..., None] * w["query"] * (1 - hidden ** 2)
        g["att"] = np.einsum("tbi,tbj->ij", states, to_hidden)
        to_states = share[..., None] * to_pooled + to_hidden @ w["att"].T
        for way, at in (("f", slice(0, n)), ("b", slice(n, 2 * n))):
            back = np.zeros((x.shape[1], n))
            for t in range(len(x) - 1, -1, -1) if way == "f" else range(len(x)):
                h, u, z, r, new = keep[way, t]
                d = to_states[t, :, at] + back
                d_new = d * (1 - z) * (1 - new ** 2)
                d_gates = np.concatenate((d * (h - new) * z * (1 - z), d_new * u[:, 2 * n:] * r * (1 - r)), axis=1)
                d_u = np.concatenate((d_gates, d_new * r), axis=1)
                d_a = np.concatenate((d_gates, d_new), axis=1)
                g["x" + way] += x[t].T @ d_a
                g["c" + way] += d_a.sum(axis=0)
                g["h" + way] += h.T @ d_u
                back = d * z + d_u @ w["h" + way].T
        return g

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 500, batch: int = 128, rate: float = 0.01, seed: int = 7) -> None:
        """Train with Adam on windows `x` (window, time, input); half of each batch is toxic."""
        draw, m, v = np.random.default_rng(seed), {}, {}
        sides = [np.flatnonzero(y == k) for k in (0, 1)]
        for step in range(1, steps + 1):
            rows = np.concatenate([draw.choice(s, batch // 2) for s in sides])
            for k, g in self.gradients(x[rows].transpose(1, 0, 2).astype(float), y[rows]).items():
                m[k] = 0.9 * m.get(k, 0) + 0.1 * g
                v[k] = 0.999 * v.get(k, 0) + 0.001 * g * g
                self.weights[k] -= rate * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.999 ** step)) + 1e-8)


@dataclass
class Scorer:
    """Scores whole texts by their most toxic window."""

    evidence: Evidence
    network: Network
    slope: float
    shift: float

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """For each text a number from 0 to 1; texts without words are scored like neutral ones."""
        out, held, size = [], [], 0
        for text in texts:
            found = words(text)
            held.append(self.evidence.of(found))
            size += len(found)
            if size >= _WORDS_AT_ONCE:
                out.append(_highest(self.network, held))
                held, size = [], 0
        if held:
            out.append(_highest(self.network, held))
        return _sigmoid(self.slope * np.concatenate(out) + self.shift) if out else np.zeros(0)


def _windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words' evidence in one array, each window's start in it, and each text's first window."""
    padded = [x if len(x) >= WINDOW else np.concatenate((x, np.zeros((WINDOW - len(x), x.shape[1]), x.dtype))) for x in texts]
    starts = [window_starts(len(x)) for x in padded]
    at = np.cumsum([0, *map(len, padded)])
    return np.concatenate(padded), np.concatenate([s + a for s, a in zip(starts, at)]), np.cumsum([0, *map(len, starts[:-1])])


def _highest(network: Network, texts: list[np.ndarray], at_once: int = 2048) -> np.ndarray:
    """The highest window logit of each text."""
    rows, starts, first = _windows(texts)
    steps = np.arange(WINDOW)[:, None]
    logits = [network.forward(rows[steps + starts[i:i + at_once]]) for i in range(0, len(starts), at_once)]
    return np.maximum.reduceat(np.concatenate(logits), first)


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", order_col: str = "doc_id", max_per_label: int = 4000) -> Scorer:
    """Fit a scorer to labelled texts (label 1: toxic).

    At most `max_per_label` rows of each label are used, chosen by hash of `order_col`. Rows
    without text or label are left out. The documents are halved: the network sees the windows of one half with
    the evidence counted on the other half, so it learns how far such evidence holds for new
    texts. From each text it learns the windows with most evidence and one at random. If a label is missing,
    all scores are the share of toxic rows.
    """
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isin(0, 1)).select(text_col, F.col(label_col).cast("int"), F.xxhash64(order_col).alias("_order"))
    # The order alone decides which rows are used, so that no other texts travel.
    last = {}
    for label in (0, 1):
        chosen = usable.where(F.col(label_col) == label).select("_order").orderBy("_order").limit(max_per_label)
        last[label] = chosen.agg(F.max("_order")).first()[0]
    wanted = F.col("_order") <= F.when(F.col(label_col) == 1, F.lit(last[1])).otherwise(F.lit(last[0])).cast("long")
    below = F.col("_order") <= F.lit(max((x for x in last.values() if x is not None), default=None)).cast("long")
    rows = sorted(tuple(r) for r in usable.where(below & wanted).select(label_col, "_order", text_col).collect())
    rows = [(text, label) for label, _, text in rows]
    texts, labels = [r[0] for r in rows], np.array([r[1] for r in rows], int)
    evidence, network = Evidence(map(words, texts), labels), Network(1 + len(PARTS))
    if len(set(labels)) < 2 or min(np.bincount(labels)) < 2:
        share = (labels.sum() + 0.01) / (len(labels) + 1)
        return Scorer(evidence, _lighter(network), 0.0, float(np.log(share / (1 - share))))
    half = np.zeros(len(labels), int)
    for label in (0, 1):
        half[np.flatnonzero(labels == label)[::2]] = 1
    halves = [Evidence((words(t) for t, h in zip(texts, half) if h != side), labels[half != side]) for side in (0, 1)]
    draw, picked, y = np.random.default_rng(7), [], []
    for text, label, side in zip(texts, labels, half):
        seen, starts, _ = _windows([halves[side].of(words(text))])
        strength = np.concatenate(([0], np.cumsum(np.maximum(seen, 0).sum(axis=1))))
        chosen = set(np.argsort(strength[starts] - strength[starts + WINDOW])[:2].tolist()) | (set() if label else {int(draw.integers(len(starts)))})
        picked += [seen[s:s + WINDOW] for s in starts[list(chosen)]]
        y += [label] * len(chosen)
    network.fit(np.array(picked), np.array(y, float))
    network = _lighter(network)
    highest = np.array([_highest(network, [halves[side].of(words(text))])[0] for text, side in zip(texts, half)])
    return Scorer(evidence, network, *_calibrated(highest, labels, labelled=float(usable.agg(F.avg(label_col)).first()[0])))


def _lighter(network: Network) -> Network:
    network.weights = {k: v.astype(np.float32) for k, v in network.weights.items()}
    return network


def _calibrated(logits: np.ndarray, labels: np.ndarray, labelled: float) -> tuple[float, float]:
    """Slope and shift that turn the highest logit into a probability, given the share of toxic rows among all labelled ones."""
    weight = np.where(labels == 1, labelled / labels.mean(), (1 - labelled) / (1 - labels.mean()))
    goal = np.where(labels == 1, 1 - 1 / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    x = np.stack((logits, np.ones_like(logits)), axis=1).astype(float)
    fit = np.array([1.0, 0.0])
    for _ in range(200):  # short steps, for Newton's overshoot where the classes lie apart
        p = _sigmoid(x @ fit)
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (weight * (p - goal)) + 0.1 * (fit - [1.0, 0.0]))
        fit = fit - step * min(1.0, 0.3 / max(np.abs(step).max(), 1e-12))
    return float(max(fit[0], 0.01)), float(fit[1])


def toxicity(scorer: Scorer, text: Column | str) -> Column:
    """The score of whole texts as a column; null counts as empty."""
    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(scorer.score(batch).astype(float))
    return of(F.coalesce(text, F.lit("")))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def trained(spark: SparkSession, data_dir: str) -> Scorer:
    """A scorer for the labelled documents of a data folder, without those held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    return train(read_table(spark, data_dir, "documents").select("doc_id", "text").join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Score of every document, and whether it counts as toxic."""
    scored = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), toxicity(trained(spark, data_dir), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
