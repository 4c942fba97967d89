"""Ranked search against scoring every document, on texts made up here."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from mercado.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _expected(docs, items, top):
    words = [(i, Counter(_terms(t))) for i, t in docs]
    lengths = [sum(c.values()) for _, c in words]
    n_docs, n_terms = sum(n > 0 for n in lengths), sum(lengths)
    df = Counter(t for _, c in words for t in c)
    rows = []
    for item in {i for i, _ in items}:
        asked, scores = {t for i, text in items if i == item for t in _terms(text)}, []
        for (doc, c), n in zip(words, lengths, strict=True):
            m = 50 + (50 * n * n_docs) // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in asked if t in c)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        rows += [(item, k, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return rows


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdeÉ9", k=rng.randint(1, 4))) for _ in range(250)]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 90))) for _ in range(700)]
    docs = [(i * 2, t) for i, t in enumerate(texts + texts[:5] * 40 + [None, "", "., !", "A-b_c;D", "aa " * 400_000])]
    items = [(i, rng.choice(texts)[:150] if i % 3 else " ".join(rng.choices(vocabulary, k=9))) for i in range(25)]
    return docs, items + [(3, "abc É 9"), (90, None), (91, ""), (92, "wordthatnobodyhas"), (None, "a b")]


@pytest.mark.parametrize("sizes", [{}, {"cells": 20_000, "query_terms": 60, "top": 7}])
def test_ranks_match_scoring_everything(spark, corpus, sizes):
    docs, items = corpus
    docs = [*docs, (None, "a b c")]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, n int, terms string").repartition(3)
    queries = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, item int")
    found = [tuple(r) for r in ranked_search.best_documents(table, queries, **sizes).collect()]
    assert sorted(found, key=repr) == sorted(_expected(docs, items, sizes.get("top", ranked_search.TOP)), key=repr)


def test_blocks_are_skipped_only_below_the_threshold():
    """Documents of one topic are not scored for an item of another once enough are found."""
    rng = np.random.default_rng(1)
    values = np.zeros((2, 400, 40))
    values[:, ::2, :20] = rng.integers(5, 9, (2, 200, 20))
    values[:, 1::2, 20:] = rng.integers(5, 9, (2, 200, 20))
    values[:, :, 0] = 90  # a term that all documents share, so that its list must be visited
    searcher = ranked_search.Searcher([np.arange(20)], np.ones(40, np.int64), top=5)
    assert searcher.see(np.arange(400), values[0]) == 400
    assert 5 <= searcher.see(np.arange(400, 800), values[1]) <= 220
    scores = np.vstack(values)[:, :20].sum(axis=1)
    assert searcher.found[0][1].tolist() == np.lexsort((np.arange(800), -scores))[:5].tolist()


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([("q", "a b")], "item_id string, text string")
    assert ranked_search.best_documents(none, asked).collect() == []
    some = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert ranked_search.best_documents(some, asked.where("false")).collect() == []
    assert [tuple(r)[:3] for r in ranked_search.best_documents(some, asked).collect()] == [("q", 1, 1)]
