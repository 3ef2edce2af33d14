"""Ranked search against a plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lethe.llm import search


def _terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def _expected(docs, items, k):
    counts = [(i, Counter(_terms(text))) for i, text in docs if i is not None]
    n, length = sum(bool(x) for _, x in counts), sum(x.total() for _, x in counts)
    frequency = Counter(term for _, x in counts for term in x)
    rows = []
    for item in {i for i, _ in items if i is not None}:
        scores = []
        for doc, held in counts:
            m = 100 - 50 + 50 * held.total() * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1))) * (1_000_000_000 * held[t] // (1000 * held[t] + 20 * m))
                for t in {t for i, text in items if i == item for t in _terms(text)}
                if t in held
            )
            scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return sorted(rows)


@pytest.fixture(scope="module")
def tables():
    """Made-up texts with frequent and rare terms, ties, copies and rows without text or id."""
    rng = random.Random(11)
    word = lambda: f"{rng.choice(['The', 'w', 'É', 'x_'])}{int(rng.paretovariate(0.6)) % 300}"
    text = lambda n: rng.choice([" ", "-", "\n"]).join(word() for _ in range(n))
    docs = [(i * 3, text(rng.choice([0, 1, 5, 40, 300]))) for i in range(400)]
    docs += [(5000 + i, docs[7][1]) for i in range(60)] + [(1, None), (2, "?! ..."), (None, "the1"), (4, text(30_000))]
    items = [(i, text(rng.choice([1, 8, 60]))) for i in range(25)] + [(90, docs[7][1]), (91, None), (92, "nowhere"), (90, "w1"), (None, "w1")]
    return docs, items


@pytest.mark.parametrize(("block", "terms"), [(1 << 22, 1 << 20), (900, 50)])
def test_best_documents(spark, tables, monkeypatch, block, terms):
    """Whole results, also with many blocks and several rounds of queries."""
    monkeypatch.setattr(search, "_BLOCK", block)
    monkeypatch.setattr(search, "_ROUND", terms)
    docs, items = tables
    frames = spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, search.best_documents(*frames, k=20).collect())) == _expected(docs, items, 20)


def test_bounds_stop_early_with_exact_scores():
    rng = np.random.default_rng(2)
    ids, lists = np.arange(20_000)[::-1].copy(), []
    for n in (20_000, 9_000, 300, 3):
        lists.append((rng.choice(20_000, n, replace=False).astype(np.int32), np.sort(rng.integers(1, 50, n))[::-1].copy()))
    total = np.zeros(20_000, np.int64)
    for docs, values in lists:
        total[docs] += values
    best = np.lexsort((ids, -total))[:50]
    found = search.best_by_bounds(lists, ids, 50)
    assert found[0].tolist() == ids[best].tolist()
    assert found[1].tolist() == total[best].tolist()


def test_no_documents_or_queries(spark):
    some = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.best_documents(none, items).collect() == []
    assert search.best_documents(some, items.limit(0)).collect() == []
    assert search.best_documents(some.selectExpr("doc_id", "'' as text"), items).collect() == []
