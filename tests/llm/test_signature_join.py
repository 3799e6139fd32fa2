"""Near duplicates by signatures against comparing every pair of full sets."""

from __future__ import annotations

import random
import re

import pytest

from chartwright.llm import signature_join as J
from chartwright.llm.key_lists import with_keys, without_keys


def _set(text):
    lowered = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set())


def every_pair(docs):
    """doc_id -> (n_shingles, component_id, kept) by the definition."""
    sets = {key: _set(text) for key, text in docs}
    component = {key: key for key in sets}

    def top(key):
        while component[key] != key:
            key = component[key]
        return key

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                component[y] = x
    return {key: (len(sets[key]), top(key), top(key) == key) for key in keys}


def _found(spark, docs):
    table = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 AS key", "'x' AS node", "2 AS post", "3 AS component")
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in J.similar_texts(table.repartition(3)).collect()}


def _edited(made, words, share):
    return " ".join(made.choice("xyz") * 5 + str(made.random()) if made.random() < share else w for w in words)


def _corpus():
    made = random.Random(9)
    vocabulary = [f"v{i}" for i in range(800)]
    docs = []
    for group in range(12):
        words = made.choices(vocabulary, k=made.choice([12, 80, 400]))
        docs += [_edited(made, words, made.choice([0, .02, .05, .09])) for _ in range(made.choice([1, 2, 15]))]
    chain = made.choices(vocabulary, k=200)                    # ends of a chain are linked only through its middle
    for i in range(8):
        docs.append(" ".join(chain[i * 8:] + [f"c{j}" for j in range(i * 8)]))
    docs += ["same pair " + made.choice(vocabulary) for _ in range(40)]    # a pair of words that very many texts hold
    docs += [None, "", " \t\n", "one", "ONE", "One two", "one TWO", "É è", "é è", "a\x1cb", "a b", "w " * 5000, docs[0], docs[0].upper()]
    made.shuffle(docs)
    return [(7 * i, text) for i, text in enumerate(docs)]


def test_components_equal_comparing_every_pair(spark):
    docs = _corpus()
    assert _found(spark, docs) == every_pair(docs)


def test_long_postings_and_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(J, "LONGEST_POSTING", 5)
    monkeypatch.setattr(J, "TASK_POSTS", 100)
    docs = _corpus()
    assert _found(spark, docs) == every_pair(docs)


def test_odd_tables(spark):
    assert _found(spark, []) == {}
    assert _found(spark, [(1, None), (2, "")]) == {1: (0, 1, True), 2: (0, 2, True)}
    assert _found(spark, [(None, "a b"), (3, "a b"), (3, "a b")]) == {3: (1, 3, True)}


@pytest.mark.parametrize("n", [0, 3, 500])
def test_rows_by_a_list_of_keys(spark, monkeypatch, n):
    monkeypatch.setattr("chartwright.llm.key_lists.MOST_BITS", 256)          # so that many hashes are shared
    rows = spark.range(2000).selectExpr("nullif(id, 7) AS k", "id AS bits", "'t' AS place")
    keys = spark.range(n).selectExpr("id * 3 AS k").unionByName(spark.range(n).selectExpr("id * 3 AS k"))
    listed = {3 * i for i in range(n)}
    kept, rest = with_keys(rows, keys, "k").collect(), without_keys(rows, keys, "k").collect()
    assert sorted(r.bits for r in kept) == sorted(i for i in range(2000) if i in listed)
    assert sorted(r.bits for r in rest) == sorted(i for i in range(2000) if i not in listed)
    assert with_keys(rows, keys, "k").columns == without_keys(rows, keys, "k").columns == rows.columns


def test_nothing_that_grows_with_the_documents_is_broadcast(spark):
    docs = spark.createDataFrame([(i, f"a {i % 3} b c") for i in range(9)], "doc_id bigint, text string")
    listed = docs.select("doc_id").filter("doc_id < 5")
    assert "BroadcastHashJoin" not in J.similar_texts(docs)._jdf.queryExecution().executedPlan().toString()
    for select, found in ((with_keys, range(5)), (without_keys, range(5, 9))):
        rows = select(docs, listed, "doc_id")
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "LeftSemi" not in plan and "LeftAnti" not in plan     # these would come before the bitmap
        assert sorted(r.doc_id for r in rows.collect()) == list(found)
