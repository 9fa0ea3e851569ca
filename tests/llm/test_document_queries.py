"""Queries over whole document tables against plain loops over all texts."""

import hashlib
import re
from collections import Counter

import pytest

from thermoflow.llm import line_dedup, spot_signatures, substring_dedup

from ..conftest import data_dir


def sha(text):
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


@pytest.fixture(scope="module")
def texts(spark):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").collect()}


def test_passages_seen_in_an_earlier_document_go(spark, texts):
    first, want = {}, {}
    for doc, text in sorted(texts.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        gone = set()
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at:at + 50]), doc) < doc:
                gone.update(range(at, at + 50))
        want[doc] = (len(words), len(gone), sha(" ".join(w for i, w in enumerate(words) if i not in gone)))
    got = substring_dedup.removed_passages(spark, data_dir("sf0.001")).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == want and len(got) == len(want)


def test_lines_of_ten_documents_go(spark, texts):
    blank = " \t\n\v\f\r"
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(blank))
    docs = Counter(k for text in texts.values() for k in {key(line) for line in text.split("\n")} if k)
    want = {}
    for doc, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if docs[key(line)] < 10]
        want[doc] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    got = line_dedup.line_dedup_digest(spark, data_dir("sf0.001")).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in got} == want and len(got) == len(want)


def test_edited_texts_end_with_the_start_of_the_next(spark, texts):
    order = sorted(texts, reverse=True)
    want = {}
    for doc, following in zip(order, order[1:] + order[:1]):
        text, third = texts[doc], len(texts[doc]) // 3
        want[doc] = (len(text), sha(text[:len(text) - third] + texts[following][:third]))
    got = spot_signatures.fingerprint_robustness(spark, data_dir("sf0.001")).collect()
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in got} == want and len(got) == len(want)
    assert all(0 <= x <= 1 for r in got for x in (r.near_edited, r.near_next))
