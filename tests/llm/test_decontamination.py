"""Benchmark passages in documents, against a plain search over every place of every text."""

import random
import time

from chartwright.llm import decontamination as D

LETTERS = "abcdefghij klm"


def _fold(text):
    return "".join(" " if x.isspace() else x.lower() for x in text)


def _fewest_edits(passage, text):
    """Of the passage against any part of the text."""
    row = [0] * (len(text) + 1)
    for i, x in enumerate(passage, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return min(row)


def _stands_alone(item, text):
    at = text.find(item)
    while at >= 0:
        before, after = text[at - 1:at], text[at + len(item):][:1]
        if not (before.isalnum() and item[0].isalnum()) and not (after.isalnum() and item[-1].isalnum()):
            return True
        at = text.find(item, at + 1)
    return False


def test_finds_what_a_plain_search_finds(spark):
    made = random.Random(5)

    def text(n):
        return "".join(made.choices(LETTERS, k=n)).strip()

    items = [text(made.choice([60, 90, 150])) for _ in range(12)] + ["abc de", "f", "Two words, here", "x" * 45, "-" * 50, "", "  "]
    docs = [None, "", "f", "abc def", "(ABC\tde)", "two words, here!", "-" * 400, "x" * 44, "x" * 46]
    for item in items[:12] * 3:
        changed = list(item)
        for _ in range(made.randint(0, 9)):
            at = made.randrange(len(changed))
            changed[at:at + 1] = made.choice([[], ["z"], [changed[at], "z"]])
        docs.append(text(made.randint(0, 80)) + "\n" + "".join(changed).upper() + "\n" + text(50))
    want = set()
    for i, doc in enumerate(docs):
        for j, item in enumerate(items):
            a, b = _fold(item).strip(), _fold(doc or "")
            if a and b and (_fewest_edits(a, b) <= min(len(a) // 20, (len(a) - D.Q) // D.Q) if len(a) >= D.MIN_LENGTH else _stands_alone(a, b)):
                want.add((i, j))
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0]), (99, None)], "item_id bigint, text string")
    found = D.benchmark_matches(table, benchmark).collect()
    assert {(x.doc_id, x.item_id) for x in found} == want and len(want) > 20
    for x in found:
        part, item = _fold(docs[x.doc_id])[x.start:x.end], _fold(items[x.item_id]).strip()
        assert _fewest_edits(item, part) == x.edits
    clean = {x.doc_id for x in D.drop_contaminated(table, benchmark).collect()}
    assert clean == set(range(len(docs))) - {i for i, _ in want}


def test_parts_of_a_benchmark_find_the_same(spark, monkeypatch):
    items = [(i, f"{i} " * 30) for i in range(20, 30)]
    docs = spark.createDataFrame([(i, f"so {text} on") for i, text in items] + [(None, items[0][1]), (None, "clean")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    whole = sorted(map(repr, D.benchmark_matches(docs, benchmark).collect()))
    monkeypatch.setattr(D, "MAX_CHARACTERS", 300)
    assert sorted(map(repr, D.benchmark_matches(docs, benchmark).collect())) == whole and len(whole) == 11
    assert [x.text for x in D.drop_contaminated(docs, benchmark).collect()] == ["clean"]
    assert D.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_repetitive_text_takes_seconds():
    passages = D.index_passages(["title " + "-" * 80 + " end of it", "-" * 80, "no " * 30])
    start = time.monotonic()
    found = D.find_passages(passages, "-" * 1_000_000)
    assert time.monotonic() - start < 60
    assert [x for x in found if x[0] == 1] == [(1, i * 80, i * 80 + 80, 0) for i in range(12_500)]
