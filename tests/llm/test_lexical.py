"""Ranked search against a plain version that scores every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from blotter.llm import lexical, queries
from blotter.session import Stages

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _counts(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def ranked(docs, items, k):
    """[(item_id, rank, doc_id, score)] of (id, text) pairs."""
    held = [(name, c) for name, c in ((name, _counts(text)) for name, text in docs) if c]
    n, length = len(held), sum(c.total() for _, c in held)
    df = Counter(term for _, c in held for term in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in df}
    rows = []
    for item, text in items:
        scored = []
        for name, c in held:
            m = 100 - 75 + 75 * c.total() * n // length
            part = lambda tf: 1_000_000_000 * tf // (1000 * tf + 8 * m)
            score = sum(times * weight[t] * part(c[t]) for t, times in _counts(text).items() if t in c)
            if score > 0:
                scored.append((-score, name))
        rows += [(item, at + 1, name, -score) for at, (score, name) in enumerate(sorted(scored)[:k])]
    return sorted(rows)


def _found(spark, docs, items, k):
    docs = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, block string, term int")
    items = spark.createDataFrame([(*i, "y") for i in items], "item_id long, text string, score string")
    found = lexical.rank(docs.repartition(3), items, k, Stages(spark, "test"))
    return sorted(tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect())


def _texts(n, seed=5):
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcDEé9梦", k=draw.randint(1, 5))) for _ in range(80)]
    return [draw.choice(" -\n").join(draw.choices(words, weights=range(1, 81), k=draw.randint(0, 40))) for _ in range(n)]


@pytest.mark.parametrize("block, bundle", [(16_384, 256), (7, 3)])
def test_equals_scoring_every_document(spark, monkeypatch, block, bundle):
    monkeypatch.setattr(lexical, "BUNDLE", bundle)
    monkeypatch.setattr(lexical, "POSTINGS", 20 * block)
    texts = _texts(90)
    texts += [texts[0]] * 9 + [None, "", " -- ", "common " * 3000, "\x00odd\x7fsigns_here"]
    docs = [(i * 3 - 20, t) for i, t in enumerate(texts)]
    items = list(enumerate([*_texts(8, seed=9), texts[0], texts[3] + " " + texts[3], None, "", "absentword", "common"]))
    found = _found(spark, docs, items, 4)
    assert found == ranked(docs, items, 4)
    assert sum(1 for row in found if row[0] == 8) == 4


def test_a_term_in_every_document_and_empty_tables(spark):
    docs = [(i, "the same") for i in range(5)]
    assert _found(spark, docs, [(1, "the")], 3) == ranked(docs, [(1, "the")], 3)
    assert _found(spark, [], [(1, "the")], 3) == []
    assert _found(spark, docs, [], 3) == []
    assert _found(spark, [(None, "a word"), (1, "a word"), (2, "other")], [(None, "word"), (7, "word")], 3) == ranked([(1, "a word"), (2, "other")], [(7, "word")], 3)


def test_ranks_the_benchmark(spark, odd_dir):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{odd_dir}/{name}.parquet").select(*columns).collect()]
    found = queries.ranked_documents(spark, odd_dir)
    assert found.columns[:4] == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in found.collect()) == ranked(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"), 10)
