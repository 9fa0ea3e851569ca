"""Whitening, spelling variants and MinHash near-copies against brute force on made-up rows."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from thermoflow.llm import minhash, spelling, whitening
from thermoflow.session import fresh_dir


def save(spark, name, df):
    folder = fresh_dir(spark, "tables")
    df.write.parquet(f"{folder}/{name}.parquet")
    return folder


# -- whitening ----------------------------------------------------------------
def embeddings(spark, vectors):
    return save(spark, "embeddings", spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
                .withColumn("x", F.lit("a clashing column")))


def test_whitening_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(2)
    good = (rng.standard_normal((300, 9)) * np.linspace(3, 0.2, 9)).astype(np.float32)
    good[50:90] = good[3]                                # copies have no weight in the fit
    odd = [None, [], [1.0] * 8 + [None], [1.0] * 8 + [float("nan")], [float("inf")] * 9]
    rows = whitening.whitened_embeddings(spark, embeddings(spark, good.tolist() + odd)).toPandas()
    x = np.floor(256 * good.astype(float)).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(rows) == 4 * 300 and set(rows["n"]) == {n} and rows["identity_error"].max() < 1e-9
    for component in range(1, 5):
        got = rows[rows.component == component].sort_values("vec_id")
        want = (x - sums / n) @ vectors[:, -component] / np.sqrt(values[-component])
        assert min(np.abs(got.whitened - want).max(), np.abs(got.whitened + want).max()) < 1e-9
        assert np.allclose(got.explained, values[-component] / values.sum(), rtol=1e-9)
        assert (got.deviation.to_numpy() == np.square(n * x - sums).sum(axis=1)).all()


def test_whitening_finds_equal_variances_and_only_directions_that_vary(spark):
    corners = [[a, b, 5.0] for a in (-1.0, 1.0) for b in (-1.0, 1.0)]
    rows = whitening.whitened_embeddings(spark, embeddings(spark, corners)).toPandas()
    assert sorted(set(rows.component)) == [1, 2] and np.allclose(rows.explained, 0.5) and np.allclose(rows.groupby("vec_id").whitened.apply(lambda w: (w ** 2).sum()), 2)
    for vectors in ([], [None], [[1.0, 2.0]] * 3):
        empty = whitening.whitened_embeddings(spark, embeddings(spark, vectors))
        assert empty.count() == 0 and empty.columns == rows.columns.tolist()


# -- spelling -----------------------------------------------------------------
def one_edit(a, b):
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[i + (len(a) == len(b)):] == long[i + 1:]


def test_neighbours_are_all_words_one_letter_apart(spark):
    rng = random.Random(3)
    words = {"é" * 5, "aaaaa", "aaaaaa", "a" * 40, "a" * 41, "a" * 42, "a" * 43, "a" * 3000, "a" * 3001, "b" + "a" * 41, "a" * 1500 + "b" + "a" * 1500}
    words |= {"".join(rng.choice("abc") for _ in range(rng.randint(5, 7))) for _ in range(300)}
    for _ in range(20):
        base = "".join(rng.choice("ab") for _ in range(rng.randint(39, 44)))
        at = rng.randrange(len(base))
        words |= {base, base[:at] + base[at + 1:], base[:at] + "c" + base[at + 1:], base[:at] + "d" + base[at:]}
    found = spelling.neighbours(spark.createDataFrame([(w, 3) for w in words], "word string, n long"))
    assert sorted((r.word, r.near) for r in found.collect()) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_spelling_groups_follow_the_more_frequent_form(spark):
    counts = {"colour": 40, "colours": 20, "coloors": 10, "coloor": 20, "cxloors": 5, "tables": 7, "tablet": 7, "tabler": 3, "single": 9}
    got = {r.word: r for r in spelling.spelling_groups(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert {w: (r.form, r.root, r.n_near, r.form_n) for w, r in got.items()} == {
        "colour": (None, "colour", 2, None), "colours": ("colour", "colour", 2, 40), "coloor": ("colour", "colour", 2, 40),
        "coloors": ("coloor", "colour", 3, 20), "cxloors": ("coloors", "colour", 1, 10), "single": (None, "single", 0, None),
        "tables": (None, "tables", 2, None), "tablet": (None, "tablet", 2, None), "tabler": ("tables", "tables", 2, 7)}


def test_document_words_are_counted_with_their_typos(spark):
    texts = ["Großes HAUS, großes Haus; ÉCOLE école" + " thermostat" * (i % 3) for i in range(400)] + [None, "", "x1y2"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("word", F.lit("clash"))
    got = {r.word: r.n for r in spelling.document_spellings(spark, save(spark, "documents", docs)).collect()}
    want = {}
    for i, text in enumerate(texts):
        for run in (text or "").replace(",", " ").replace(";", " ").replace("1", " ").replace("2", " ").split():
            word = "".join(c.lower() if c.isascii() else c for c in run)
            check = zlib.crc32(f"{i}:{word}".encode())
            if check % 97 == 0:
                word = word[:check % len(word)] + word[check % len(word) + 1:]
            want[word] = want.get(word, 0) + 1
    assert got == {w: n for w, n in want.items() if n >= 3 and len(w) >= 5}
    assert spelling.document_spellings(spark, save(spark, "documents", docs.where("false"))).count() == 0


# -- near-copies --------------------------------------------------------------
def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    word = lambda: f"w{rng.randrange(3000)}"
    texts = [None, "", " \t\n", "one", "ONE", "one two three", "one  Two\nthree", "one two three four", " ", "one two"]
    for _ in range(60):
        base = [word() for _ in range(rng.randint(5, 150))]
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    hot = [word() for _ in range(120)]
    texts += [" ".join(hot[:i % 60] + [word()] + hot[i % 60 + 1:]) for i in range(150)] + [" ".join(hot)] * 40
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    split = [[w.lower() for w in (t or "").encode().split()] for t in texts]
    sets = {i: {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set() for i, w in zip(ids, split)}
    root = {i: i for i in ids}
    for a in sorted(ids):
        for b in sorted(ids):
            if a < b and root[a] != root[b] and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").withColumn("key", F.lit(1)).repartition(7)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.document_near_copies(spark, save(spark, "documents", docs)).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in ids}


def test_similar_documents_of_one_table_give_fewer_links_than_groups():
    # 60 sets of 100 hashes, each sharing 95 with the next, and 40 sets with half of their hashes in common.
    sets = [list(range(5 * i, 5 * i + 100)) for i in range(60)] + [[*range(1000, 1050), *range(2000 + 50 * i, 2050 + 50 * i)] for i in range(40)]
    rows = pa.RecordBatch.from_pydict({"key": pa.array([0] * 100), "group": pa.array(range(100)), "keys": pa.array([[7] * 24] * 100), "set": pa.array(sets)})
    batches = minhash._joined_groups(80)(iter([rows.slice(0, 33), rows.slice(33)]))
    links = [link for batch in batches for link in zip(*(column.to_pylist() for column in batch.columns))]
    assert len(links) == 59
    root = list(range(100))
    for a, b in links:
        root = [root[a] if r == root[b] else r for r in root]
    assert len(set(root[:60])) == 1 and len(set(root)) == 41


@pytest.mark.parametrize("rows,groups", [([], []), ([(1, "a b"), (1, "a b"), (None, "a b"), (None, None), (3, "A b")],
                                                    [(None, 0, None), (None, 1, None), (1, 1, 1), (1, 1, 1), (3, 1, 1)])])
def test_near_copies_of_empty_tables_and_repeated_or_missing_ids(spark, rows, groups):
    found = minhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((tuple(r) for r in found.collect()), key=repr) == sorted(groups, key=repr)
