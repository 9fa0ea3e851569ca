"""Substring, line and SimHash dedup against brute force on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from thermoflow.llm import line_dedup, simhash, substring_dedup
from thermoflow.llm.components import components

DOCS = "doc_id long, text string, id string, keep string, fp string"


def corpus(seed):
    """Texts that share passages, with edits, repeats, nulls, empty and very long ones."""
    draw = random.Random(seed)
    word = lambda: draw.choice(["Ab", "ba", "c", "dé", "e."]) + str(draw.randrange(400))
    passages = [[word() for _ in range(n)] for n in (49, 50, 51, 70, 130)]
    texts = []
    for _ in range(40):
        text = []
        for _ in range(draw.randrange(4)):
            text += [word() for _ in range(draw.randrange(30))] + draw.choice(passages)
        if text and draw.random() < 0.4:
            text[draw.randrange(len(text))] = "changed"
        texts.append(draw.choice([" ", "\n", "\t "]).join(text))
    texts += [None, "", " \n ", "word", texts[3], texts[3], " ".join(passages[4] * 40), " ".join(passages[4] * 41)]
    return [(3 * i, t, "x", None, "y") for i, t in enumerate(texts)]


@pytest.mark.parametrize("crowded", [2_000, 1])
def test_repeated_passages(spark, monkeypatch, crowded):
    monkeypatch.setattr(substring_dedup, "CROWDED", crowded)
    rows = corpus(1)
    found = substring_dedup.repeated(spark.createDataFrame(rows, DOCS).repartition(5)).collect()
    earlier, wanted = set(), {}
    for key, text, *_ in rows:
        words = substring_dedup.words(text)
        windows = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        wanted[key] = {i + j for i, w in enumerate(windows) if w in earlier for j in range(50)}
        earlier.update(windows)
    got = {key: set() for key in wanted}
    for row in found:
        got[row.id].update(range(row.start, row.end))
    assert got == wanted and sum(map(len, wanted.values())) > 1000


def test_automaton_matching_statistics():
    draw = random.Random(3)
    for _ in range(200):
        *known, text = [[draw.randrange(3) for _ in range(draw.randrange(14))] for _ in range(4)]
        automaton = substring_dedup.SuffixAutomaton()
        for t in known:
            automaton.add(t)
        runs = {tuple(t[i:j]) for t in known for i in range(len(t)) for j in range(i, len(t) + 1)} | {()}
        assert list(automaton.matches(text)) == [max(k for k in range(i + 2) if tuple(text[i + 1 - k:i + 1]) in runs) for i in range(len(text))]


def key_of(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c"))


@pytest.mark.parametrize("keep_first", [False, True])
def test_common_lines(spark, keep_first):
    draw = random.Random(2)
    lines = ["", " ", "Buy now ", "buy NOW", "É", "é", *[f"line {i}" for i in range(30)]]
    rows = [(i, "\n".join(draw.choice(lines) for _ in range(draw.randrange(1, 9))), None, "x", "y") for i in range(60)]
    rows += [(60, None, None, None, None), (61, "", None, None, None), (62, "buy now\n" * 5000, None, None, None), rows[5]]
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    got = line_dedup.without_common_lines(docs, min_docs=10, keep_first=keep_first)
    assert got.columns == docs.columns
    count = Counter(k for _, text in {r[:2] for r in rows} for k in {key_of(x) for x in (text or "").split("\n")})
    wanted, seen = [], set()
    for key, text, *_ in sorted(set(rows), key=lambda r: r[0]):
        kept = []
        for line in (text or "").split("\n"):
            k = key_of(line)
            if not k or count[k] < 10 or keep_first and k not in seen:
                kept.append(line)
            seen.add(k)
        wanted.append((key, None if text is None else "\n".join(kept)))
    assert set(map(tuple, got.select("doc_id", "text").collect())) == set(wanted) and got.count() == len(rows)


def test_fingerprint_bits():
    for text in (None, "", "One", "a b c", "A  b\tc d e\nf a b c d", "é " * 300):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert simhash.simhash(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_links_join_all_near_fingerprints(spark, distance):
    draw = np.random.default_rng(distance)
    centres = draw.integers(0, 1 << 63, 12, dtype=np.uint64)
    near = centres[draw.integers(0, 12, 400)]
    for _ in range(4):
        near = near ^ (np.uint64(1) << draw.integers(0, 64, 400).astype(np.uint64))
    fps = np.unique(np.concatenate((centres, near, draw.integers(0, 1 << 63, 100, dtype=np.uint64)))).view(np.int64).tolist()
    found = components(simhash.links(spark.createDataFrame([(x,) for x in fps], "fp long"), distance))
    roots = {r.node: r.root for r in found.collect()}
    group = {x: x for x in fps}
    for x in sorted(fps):  # flood fill by brute force
        if group[x] == x:
            front = [x]
            while front:
                y = front.pop()
                for z in fps:
                    if z > x and group[z] == z and ((y ^ z) & (1 << 64) - 1).bit_count() <= distance:
                        group[z] = x
                        front.append(z)
    assert {x: roots.get(x, x) for x in fps} == group


def test_near_duplicates_of_odd_rows(spark):
    rows = [(5, None, "", "", ""), (4, "", "", "", ""), (9, "same text here", "", "", ""), (7, "Same TEXT here", "", "", ""), (7, "Same TEXT here", "", "", ""), (None, "alone is this one", "", "", "")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).select("doc_id", "component_id").collect()
    assert Counter(map(tuple, got)) == Counter([(5, 4), (4, 4), (9, 7), (7, 7), (7, 7), (None, None)])


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert simhash.near_duplicates(empty).count() == 0
    assert substring_dedup.repeated(empty).count() == 0
    assert line_dedup.without_common_lines(empty).count() == 0


def test_digest_of_kept_text():
    kept, n = substring_dedup.without_spans("a b  c\nd", [{"start": 1, "end": 3}, {"start": 2, "end": 3}])
    assert (kept, n) == ([b"a", b"d"], 4)
