"""Scoring, searching, extraction, mixing and packing on small made-up rows."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from thermoflow.llm import mixing, nearest, packing, spot_signatures, token_file, tokens, toxicity, wrappers
from thermoflow.session import fresh_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = ["", " ", "a", "É ö,", "<|endoftext|> x|>", "it's we're don't.", "İ. ΣΑΣ, ﬁn!", "x\x1cy\x85z 12,3", "é. 中文?", "word " * 9000]


def made_up_docs(spark, n=60):
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choice("the a sun moon of stars was bright and cold".split()) for _ in range(draw.randrange(1, 300))), "en", draw.choice("aaaaab") + "x", 1) for i in range(n)]
    rows += [(n + i, t, None, "odd", None) for i, t in enumerate(ODD)] + [(n + 20, None, None, None, None), rows[0]]
    return spark.createDataFrame(rows, DOCS), rows


def test_ids_equal_the_tokenizers():
    library = Tokenizer.from_file(tokens.default_tokenizer())
    draw = random.Random(5)
    parts = [*"aBéßİΣς.,#$1 \n€中-_<😀", "'s", "'re", "<|endoftext|>", "|>", "́", "‍"]
    texts = [*ODD, *("".join(draw.choice(parts) for _ in range(draw.randrange(12))) for _ in range(3000))]
    for text, ids in zip(texts, tokens.encoder(tokens.default_tokenizer()).encode(packing.pa.array(texts), 1)):
        assert ids.tolist() == [*library.encode(text, add_special_tokens=False).ids, 1], text


def test_new_words_reach_the_tokenizer_once_and_together():
    found = tokens.WordEncoder(tokens.default_tokenizer())
    library, texts = found._tokenizer, []

    class Watched:
        def encode_batch_fast(self, given, **options):
            texts.extend(given)
            return library.encode_batch_fast(given, **options)

    found._tokenizer = Watched()
    text = " ".join(f"{a}{b}{c}en" for a in "bdfgklmnpr" for b in "aeiouäöüyé" for c in "bdfgklmnpr")
    for _ in range(2):
        assert [ids.tolist() for ids in found.encode(packing.pa.array([text]), 1)] == [[*library.encode(text, add_special_tokens=False).ids, 1]]
    assert len(texts) <= 20


@pytest.mark.parametrize("own_stop", [True, False])
def test_ids_do_not_depend_on_the_bounds_of_memory(monkeypatch, own_stop):
    for name, value in {"_CHARS_AT_ONCE": 60, "_WORDS_AT_ONCE": 4, "_WORDS_TOGETHER": 3, "_STEM_BYTES_KEPT": 100}.items():
        monkeypatch.setattr(tokens, name, value)
    found = tokens.WordEncoder(tokens.default_tokenizer())
    library = found._tokenizer
    if not own_stop:
        found._stop = None
    texts = ["", None, *ODD, "İstanbul Straße, क़लम", "one two three. four five six seven", None, "one two"]
    assert [ids.tolist() for ids in found.encode(packing.pa.array(texts), 1)] == [[*library.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    assert [ids.tolist() for ids in found.encode(packing.pa.array(["", None]), 1)] == [[1], [1]]


def test_values_round_trip():
    values = np.array([0, 255, 256, 65535, 65536, (1 << 24) - 1, 1 << 24, (1 << 32) - 1, 7], np.uint32)
    for n in range(len(values) + 1):
        assert token_file.unpack_values(*token_file.pack_values(values[:n]), n).tolist() == values[:n].tolist()


def test_token_file_round_trip(spark):
    docs, rows = made_up_docs(spark)
    path = fresh_dir(spark, "token-file-test")
    token_file.write_token_file(docs, path)
    library, start = Tokenizer.from_file(tokens.default_tokenizer()), 0
    for (key, text, *_), got in zip(sorted(rows, key=lambda r: r[0]), token_file.read_token_file(spark, path).orderBy("start").collect()):
        wanted = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (got.id, got.start, np.frombuffer(got.ids, "<u4").tolist()) == (key, start, wanted)
        start += len(wanted)


def test_packing_places_each_token_once(spark):
    docs, rows = made_up_docs(spark, 500)
    got = packing.packed(docs, length=1024).collect()
    library, places, pieces = Tokenizer.from_file(tokens.default_tokenizer()), defaultdict(list), defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
    for spans in places.values():
        assert [a for a, _ in sorted(spans)] == [0, *np.cumsum([n for _, n in sorted(spans)])[:-1]] and sum(n for _, n in spans) <= 1024
    assert sum(r.length for r in got) > 0.95 * 1024 * len(places)
    for key, text, *_ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        wanted = [(i, len(ids[i:i + 1024]), zlib.crc32(ids[i:i + 1024].tobytes()), len(ids)) for i in range(0, len(ids), 1024)]
        assert sorted(set(pieces[key])) == wanted


def test_mixing_meets_weights_and_keeps_documents(spark):
    docs, rows = made_up_docs(spark, 400)
    got = mixing.mixed(docs, max_repeats=3.0, block_tokens=500).collect()
    assert {r.doc_id for r in got} == {r[0] for r in rows}
    size, share = defaultdict(int), {}
    for r in got:
        size[r.source] += len((r.text or "").split())
        share[r.source] = r._weight
    total = sum(size.values())
    assert all(abs(size[s] / total - w) < 0.03 for s, w in share.items())
    half = mixing.mixed(docs, budget_tokens=total / 2, block_tokens=500)
    # Each of the three sources may overrun its budget by one document; one has 9000 words, the others up to 300.
    assert abs(sum(len((r.text or "").split()) for r in half.collect()) - total / 2) <= 9600


def test_temperature_meets_entropy(spark):
    sources = spark.createDataFrame([(1000,), (100,), (10,), (0,)], "tokens long")
    exponent = mixing.temperature(sources, 1e9, entropy=0.8)
    weights = np.array([1000, 100, 10]) ** exponent / sum(np.array([1000, 100, 10]) ** exponent)
    assert abs(-(weights * np.log(weights)).sum() - 0.8) < 1e-4
    assert abs(100 ** (1 - mixing.temperature(sources, 5.0)) - 5) < 1e-3


def test_network_gradients():
    network, draw = toxicity.Network(3, 4), np.random.default_rng(0)
    x, y = draw.normal(size=(5, 6, 3)), np.array([0, 1, 1, 0, 1, 0.0])

    def loss():
        p = toxicity._sigmoid(network.forward(x))
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name, gradient in network.gradients(x, y).items():
        at = tuple(0 for _ in gradient.shape)
        values = []
        for step in (1e-5, -2e-5):
            network.weights[name][at] += step
            values.append(loss())
        network.weights[name][at] += 1e-5
        assert abs((values[0] - values[1]) / 2e-5 - gradient[at]) < 1e-6


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(6)  # made-up texts; "grumf" words stand for insults

    def text(toxic):
        words = ["".join(draw.choice("aeioulnrst") for _ in range(5)) for _ in range(draw.randrange(5, 200))]
        for _ in range(3 * toxic):
            words.insert(draw.randrange(len(words)), "grumf" + draw.choice(["", "a", "en", "ly"]))
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)] + [(900, None, 1), (901, "x", None)]
    scorer = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    bad, good = scorer.score(text(True) for _ in range(50)), scorer.score([None, "", *(text(False) for _ in range(50))])
    assert (bad >= 0.3).mean() > 0.9 and (good >= 0.3).mean() < 0.1 and 0 <= good.min() and bad.max() <= 1


def test_nearest_of_every_hundredth_vector(spark, sf_dir, monkeypatch):
    """Equal to brute force with one in five vectors measured at most; repeated rows are found twice."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    known = [(r.vec_id, np.array(r.embedding, float)) for r in table.collect() if r.embedding and np.isfinite(np.array(r.embedding, float)).all() and any(r.embedding)]
    measured, exact = [], nearest._measured
    monkeypatch.setattr(nearest, "_measured", lambda pairs, *rest: measured.append(pairs.count()) or exact(pairs, *rest))
    found = nearest.nearest_embeddings(spark, sf_dir)
    assert found.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "double")]
    got = {(r.query_id, r["rank"]): r.vec_id for r in found.collect()}
    queries = [(i, q) for i, q in known if i % 100 == 0]
    want = {(i, rank): other for i, q in queries
            for rank, (_, other) in enumerate(sorted((float(np.linalg.norm(v - q)), j) for j, v in known if j != i)[:10], 1)}
    assert sum(got.get(key) == other for key, other in want.items()) >= 0.9 * len(want) and got.keys() == want.keys()
    assert sum(measured) <= 0.2 * len(queries) * len(known)
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.vec_id, r.score) for r in nearest.nearest(few, few.where("vec_id = 1")).collect()] == [(2, 1.0), (2, 1.0)]


def test_nearest_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CANDIDATES", 60)
    monkeypatch.setattr(nearest, "QUERIES", 7)
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(300, 24)).round(3)
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 24), (1003, [float("nan")] * 24), (1004, [None] + [1.0] * 23), (1005, [1.0, 2.0]), (None, [1.0] * 24)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest.nearest(df, df.where("vec_id % 10 = 0"), k=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    for query in range(0, 300, 10):
        away = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(300), away)) if i != query][:5]
        assert got[query] == [(i, pytest.approx(away[i])) for i in order]
    assert nearest.nearest(df.where("false"), df).count() == 0


def test_main_text():
    page = """<html><head><title>t</title></head><body><header>Site</header><nav><a>Menu</a></nav><div class="ad-box">Buy</div>
      <article><header><h1>Head &amp; <i>shoulders</i></h1></header><p>One<br>two<p>three <b>four</p><ul><li>a<li>b</ul><script>x("<p>")</script>
      <div class='comments'><p>First!</p></div></article><aside>Side</aside><form>Name</form><footer>End</footer>"""
    assert wrappers.main_text(page) == "Head & shoulders\nOne two\nthree four\na\nb"
    assert wrappers.main_text(None) == wrappers.main_text("") == wrappers.main_text("<p> </p>") == "" and wrappers.main_text("1 < 2") == "1 < 2"


def test_repeated_slots_are_template(spark):
    page = lambda i: f"<body><div>Welcome {i % 2}</div><div><h1>Title {i}</h1><p>Text {i}</p></div><div>All rights {i % 3}</div></body>"
    rows = [(i, "http://one.example/" + str(i), page(i)) for i in range(60)] + [(99, None, None), (98, "http://two.example", page(98))]
    got = {r.page_id: r.text for r in wrappers.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Title {i}\nText {i}" for i in range(60))
    assert got[99] == "" and "Text 98" in got[98] and len(got) == 62


def test_names_of_the_page_hide_no_text():
    page = """<body class="has-sidebar search"><main id="content-share"><article class="post comments-open" role="search"><div class="no-comments"><p>Text</p></div>
      <div class="x sidebar">Side</div><div id="comments">First!</div><div id="intro" data-role="menu">More</div></article></main></body>"""
    assert wrappers.main_text(page) == "Text\nMore"


def test_numbered_articles_share_a_template():
    page = lambda i: f'<body class="page-{i}"><article id="post-{i}" class="post-{i} tag{i}"><h1>Title {i}</h1><p>Text {i}</p><div id="n{i}"><p>Thanks for reading</p></div></article></body>'
    assert texts_by_template([page(i) for i in range(50)]) == [f"Title {i}\nText {i}" for i in range(50)]


def texts_by_template(pages):
    template = wrappers.page_template(pages[0])
    for page in pages[1:]:
        template = wrappers.merge(template, wrappers.page_template(page))
    return [wrappers.main_text(page, template) for page in pages]


def test_copies_of_an_article_are_no_template():
    page = lambda i: f"<body><div>Welcome</div><article><h1>Title {i}</h1><p>First {i}</p><p>Second {i}</p></article></body>"
    got = texts_by_template([page(0)] * 200 + [page(i) for i in range(1, 5)])
    assert all(f"Title {i}\nFirst {i}\nSecond {i}" in text for i, text in zip([0] * 200 + [1, 2, 3, 4], got))


@pytest.mark.parametrize("n", [5, 300])
def test_recurring_subheadings_stay(n):
    page = lambda i: f"<body><article><h1>Title {i}</h1><p>Text {i}</p><h2>Background</h2><p>More {i}</p><table><tr><td>yes<td>no</table></article></body>"
    assert texts_by_template([page(i) for i in range(n)]) == [f"Title {i}\nText {i}\nBackground\nMore {i}\nyes\nno" for i in range(n)]


def test_spot_signatures(spark):
    docs, _ = made_up_docs(spark)
    sets = docs.select("text", spot_signatures.signatures(docs["text"]).alias("s"))
    found = sets.select("text", "s", spot_signatures.as_text(sets["s"]).alias("f"), spot_signatures.likeness(sets["s"], sets["s"]).alias("own")).collect()
    assert all(r.own == 1.0 and len(r.f) == 8 * len(r.s) == 8 * len(set(r.s)) for r in found)
    assert all(r.s for r in found if r.text) and not any(r.s for r in found if not r.text)


def test_signatures_cover_texts_without_common_words(spark):
    draw = random.Random(8)  # made-up words of no language
    words = lambda n: ["".join(draw.choice("bdfgkmptvz") + draw.choice("aou") for _ in range(3)) for _ in range(n)]
    start = words(10)
    texts = [" ".join(start + words(40)) for _ in range(50)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [tuple(r.s) for r in docs.select(spot_signatures.signatures(docs["text"]).alias("s")).collect()]
    assert len(set(found)) == len(texts) and min(map(len, found)) > 2


def test_following_texts(spark):
    rows = [(i * 7, f"t{i}") for i in range(50)]
    got = {r.doc_id: r.next_text for r in spot_signatures.with_next_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {key: rows[i - 1][1] for i, (key, _) in enumerate(rows)}


def test_pipeline_stages(spark, tmp_path):
    docs, _ = made_up_docs(spark)
    for name, frame in (("documents", docs), ("labels", docs.selectExpr("doc_id", "1 as quality", "cast(doc_id % 9 = 0 as int) as toxic"))):
        frame.write.parquet(f"{tmp_path}/{name}.parquet")
    for _, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and kept.count() > 0
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0
    assert "sequence_id" in corpus_pipeline.run(spark, str(tmp_path)).columns


def test_pipeline_keeps_one_of_many_copies(spark, tmp_path):
    text = "\n".join(f"line {i} of a long text with words of its own" for i in range(40))
    docs = spark.createDataFrame([(i, text, "en", "a", len(text)) for i in range(12)] + [(50, "another text\nin two lines", "en", "a", 25)], DOCS)
    kept = corpus_pipeline.drop_near_copies(spark, corpus_pipeline.drop_common_lines(spark, docs, str(tmp_path)), str(tmp_path))
    assert [r.text for r in kept.collect()].count(text) == 1


def test_pipeline_writes_documents_in_mixed_order(spark, monkeypatch):
    monkeypatch.setattr(mixing.mixed, "__defaults__", tuple(500 if x == 1_000_000 else x for x in mixing.mixed.__defaults__))
    docs, _ = made_up_docs(spark, 200)
    place = {(r.doc_id, r._at) for r in mixing.mixed(docs).collect()}
    written = [r.doc_id for r in corpus_pipeline.mix_sources(spark, docs, "").collect()]
    levels = defaultdict(list)
    for key, at in place:
        levels[key].append(at)
    once = [levels[key][0] for key in written if len(levels[key]) == 1]
    assert len(set(once)) > 10 and once == sorted(once)
