"""Very long, deeply nested and oddly named inputs of the text operators; all rows are made up."""

import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from thermoflow.llm import line_dedup, mixing, packing, substring_dedup, tokens, wrappers


def test_passages_at_the_end_of_a_very_long_text_are_recognised():
    passage = " ".join(f"w{i}" for i in range(200))
    long_text = "a " * (1 << 24) + passage
    alone, late = (substring_dedup.anchors([t], 50) for t in (passage, long_text))
    assert set(alone[3].tolist()) <= set(late[3].tolist())
    assert late[1].max() >= 1 << 24


def test_letters_before_punctuation_have_the_tokenizers_ids():
    path = tokens.default_tokenizer()
    texts = [f"ab{chr(c)}." for c in range(0x80, 0x11000) if not 0xD800 <= c < 0xE000]
    want = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in tokens.WordEncoder(path).encode(pa.array(texts), 2)] == [w.ids + [2] for w in want]


@pytest.mark.parametrize("words", [1, 16, 19, 32, 260])
def test_sequences_are_well_filled(spark, words):
    docs = spark.range(max(6000, 400_000 // words)).select(F.col("id").alias("doc_id"), F.lit("the " * words).alias("text")).coalesce(4)
    per_sequence = packing.packed(docs).groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"), F.count_if(F.col("offset") == 0).alias("first"))
    total, sequences, fullest, gaps = per_sequence.agg(F.sum("n"), F.count("*"), F.max("n"), F.count_if(F.expr("n <> end or first <> 1"))).first()
    assert fullest <= 4096 and gaps == 0
    assert total / (4096 * sequences) > 0.95


def test_attributes_and_headers_are_read_as_browsers_do():
    assert wrappers.main_text("<p data-x=it's>Hello</p><p>don't go</p><p>end</p>") == "Hello\ndon't go\nend"
    assert wrappers.main_text("<main><header><h1>Headline</h1></header><p title='a > b'>Text</p></main>") == "Headline\nText"


@pytest.mark.parametrize("page", ["<a " * 100_000, "<div>x" * 50_000, "<div>" * 100_000 + "x", "<li><div>" * 50_000 + "x", '<a ="' * 50_000 + ">", "<p>" * 100_000])
def test_unclosed_and_nested_tags_take_seconds_at_most(page):
    begun = time.monotonic()
    template = wrappers.merge(wrappers.page_template(page), wrappers.page_template(page))
    assert wrappers.main_text(page, template).count("x") == page.count("x") and time.monotonic() - begun < 20


def test_subheadings_in_blocks_of_their_own_stay_on_hosts_of_any_size():
    page = lambda i: f"<body><div><h1>Title {i}</h1></div><p>Text {i}</p><section><h2>Background</h2></section><p>More {i}</p></body>"
    for n in (5, 19, 20, 300):
        template = wrappers.page_template(page(0))
        for i in range(1, n):
            template = wrappers.merge(template, wrappers.page_template(page(i)))
        assert wrappers.main_text(page(3), template) == "Title 3\nText 3\nBackground\nMore 3"


def test_columns_with_the_operators_own_names_stay_as_they_are(spark):
    names = ["_key", "_rank", "blocks", "_block", "_last", "row", "_id", "_hash", "_keep", "id", "text_hash", "line", "_host", "_template", "host", "template"]
    rows = [(i, f"common\nline {i} of a text", "s", "http://one.example/", *range(len(names))) for i in range(30)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", "url", *names])
    for result in (mixing.mixed(docs), line_dedup.without_common_lines(docs), corpus_pipeline.drop_near_copies(spark, docs, ""), wrappers.extracted(docs, html_col="text", text_name="main")):
        assert [c for c in result.columns if c not in ("_weight", "_epoch", "_at", "main")] == docs.columns
        assert {tuple(r) for r in result.select(*names).collect()} == {tuple(range(len(names)))}
