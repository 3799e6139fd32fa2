"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from chartwright.llm import ranked_search as S

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = {i: i + 32 for i in range(65, 91)}


def _terms(text):
    return _TERM.findall((text or "").translate(_LOWER))


def every_score(docs, queries):
    """All (query, rank, document, score) by the definition."""
    held = {key: Counter(_terms(text)) for key, text in docs}
    lengths = {key: sum(c.values()) for key, c in held.items() if c}
    n_docs, n_terms = len(lengths), sum(lengths.values())
    found = []
    for query, text in queries:
        scores = []
        for key, n in lengths.items():
            m, score = 100 - 75 + (75 * n * n_docs) // n_terms, 0
            for term in _terms(text):
                df = sum(term in c for c in held.values())
                tf = held[key][term]
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * ((1_000_000_000 * tf) // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, key))
        found += [(query, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:10], 1)]
    return found


def _run(spark, docs, queries):
    table = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 AS score", "'x' AS query", "2 AS n", "3 AS key")
    asked = spark.createDataFrame(queries, "item_id bigint, text string").selectExpr("*", "1 AS asked", "2 AS rank")
    return [tuple(r) for r in S.search(table.repartition(3), asked).collect()]


def _corpus(n=400):
    made = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["Été", "ñu", "The", "a1", "日本"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(made.choices(words, weights, k=made.choice([1, 5, 40, 200])))) for i in range(n)]
    docs += [(n + i, docs[i][1]) for i in range(30)]                       # ties
    docs += [(900, None), (901, ""), (902, " ?! "), (903, "été THE_the w1-w2 " * 3000)]
    queries = [(i, " ".join(made.choices(words, k=made.choice([1, 4, 20])))) for i in range(12)]
    return docs, [*queries, (50, None), (51, "..."), (52, "unseen"), (53, "The the THE"), (54, "w0 " * 50)]


@pytest.mark.parametrize("segment", [4_000_000, 3000])
def test_ranking_equals_scoring_everything(spark, monkeypatch, segment):
    docs, queries = _corpus()
    monkeypatch.setattr(S, "CELLS", segment)
    monkeypatch.setattr(S, "PRIMING_ROWS", segment // 30)
    monkeypatch.setattr(S, "BLOCK", 8)
    assert sorted(_run(spark, docs, queries)) == sorted(every_score(docs, queries))


def test_queries_in_several_blocks(spark, monkeypatch):
    docs, queries = _corpus(60)
    monkeypatch.setattr(S, "QUERIES", 5)
    assert sorted(_run(spark, docs, queries + queries[:1])) == sorted(every_score(docs, queries))


def test_blocks_are_passed_over():
    """With a score to beat, most documents are never scored, and none that could reach it is missed."""
    import numpy as np
    made = np.random.default_rng(1)
    segments = S.Segments((made.random((50, 3)) < .3).astype(float), made.integers(100, 9000, 50), 1000, 100_000, np.zeros(3))
    held = [np.flatnonzero(made.random(50) < (.5 if i % 20 == 0 else .05)) for i in range(600)]
    table = segments.contributions([100] * 600, held, [np.ones(len(h), dtype=int) for h in held])
    scores = table @ segments.repeats
    segments.floors = np.sort(scores, axis=0)[-10]
    chosen = segments.candidates(table)
    assert chosen[scores >= segments.floors].all() and chosen.mean() < .3


def test_empty_tables(spark):
    assert _run(spark, [], [(1, "a")]) == []
    assert _run(spark, [(1, "a")], []) == []
    assert _run(spark, [(1, None)], [(1, "a")]) == []
